"""Brute-force reference implementations that compute the operators' expected results."""

import hashlib
import re
import struct
from functools import cache
from itertools import combinations

from tokenizers import Tokenizer

from loanloom.llm.tokenizing import resolve_tokenizer_path


@cache
def library(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def reference_token_ids(name, text):
    return library(name).encode(text or "", add_special_tokens=False).ids


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def sha256(value):
    return hashlib.sha256(
        value if isinstance(value, bytes) else value.encode()
    ).hexdigest()


def shingle_set(text, width):
    lowered = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def find_near_duplicate_groups(rows, width, percent=80):
    shingles = [shingle_set(text, width) for _, text in rows]
    groups = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            merged = groups[a] | groups[b]
            for member in merged:
                groups[member] = merged
    group_ids = [
        min({rows[n][0] for n in group} - {None}, default=None) for group in groups
    ]
    return [
        (row[0], len(doc_shingles), group_id, row[0] == group_id)
        for row, doc_shingles, group_id in zip(rows, shingles, group_ids)
    ]


def _extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def _is_card_number(match):
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
}

SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 24),
}


def find_matches(rules, text):
    """Return ``(start, end, kind, value)`` for each valid match, ordered by rule, then by start."""
    return [
        (*match.span(), kind, match[0])
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]


def build_span_report(doc_id, rules, spans):
    counts = (sum(span[2] == kind for span in spans) for kind in rules)
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, end, kind, _ in spans
    )
    return doc_id, *counts, sha256(serialized_spans)
