"""Incrementally update the link and watchlist tables as relation and account records arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators.labelling import Bounds, compute_column_bounds, label_delays
from loanloom.operators.linking import attach_person
from loanloom.operators.stores import LinkStore
from loanloom.plans.links import one_to_one_link
from loanloom.schemas import ACCOUNTS, LABEL, RELATIONS, get_key_type
from loanloom.sources.storage import materialize, resolve_output_folder
from loanloom.sources.tables import create_small_df
from loanloom.sources.versioned import VersionedTable
from loanloom.streaming.runner import Pace, run_foreach_batch, read_extract_stream


def stream_one_to_one_link(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain the one-to-one link, deduplicating by lowest ``row_ord`` rather than arrival order."""
    output = resolve_output_folder(spark, output)
    relations = read_extract_stream(spark, data_dir, RELATIONS, pace)
    store = LinkStore(spark, output, get_key_type(relations))
    run_foreach_batch(relations, store.merge, output, pace)
    return store.link.read()


def stream_delinquency_watchlist(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain a watchlist of delinquent linked loans, recomputed when the delay bounds change."""
    output = resolve_output_folder(spark, output)
    watchlist = Watchlist(
        spark, output, materialize(one_to_one_link(spark, data_dir), "link")
    )
    accounts = read_extract_stream(spark, data_dir, ACCOUNTS, pace)
    run_foreach_batch(
        accounts.select("row_ord", "account_key", "delay_days"),
        watchlist.merge,
        output,
        pace,
    )
    return watchlist.listed.read()


class Watchlist:
    """Watchlist state: the delinquent loans, all delays received so far, and the min and max delay."""

    def __init__(self, spark: SparkSession, folder: str, link: DataFrame):
        key_type = get_key_type(link)
        delay_schema = f"row_ord bigint, account_key {key_type}, person_key {key_type}, delay_days double"
        self.spark = spark
        self.link = link
        self.delays = VersionedTable(
            spark, f"{folder}/delays", delay_schema, ["row_ord"]
        )
        self.extremes = VersionedTable(
            spark, f"{folder}/extremes", "delay_days double", []
        )
        self.listed = VersionedTable(
            spark,
            f"{folder}/watchlist",
            f"{delay_schema}, scaled_delay double",
            ["row_ord"],
        )

    def merge(self, accounts: DataFrame, version: int) -> None:
        """Label only the new records if the bounds are unchanged; otherwise relabel all records."""
        new_delays = self.delays.append(version, attach_person(accounts, self.link))
        old_bounds_df = self.extremes.read(version)
        bounds = compute_column_bounds(
            old_bounds_df.union(new_delays.select("delay_days"))
        )
        if bounds == compute_column_bounds(old_bounds_df):
            self.listed.append(version, _filter_delinquent(new_delays, bounds))
        else:
            self.listed.replace(
                version, _filter_delinquent(self.delays.read(version + 1), bounds)
            )
            new_bounds_df = create_small_df(
                self.spark, zip(bounds), self.extremes.schema
            )
            self.extremes.replace(version, new_bounds_df)


def _filter_delinquent(delays: DataFrame, bounds: Bounds) -> DataFrame:
    return label_delays(delays, bounds).where(f"{LABEL} = 1")
