"""DuckDB SQL equivalent of the final watchlist."""

from loanloom.plans.features_sql import LABELLED_ACCOUNTS

DELINQUENCY_WATCHLIST = f"""
SELECT row_ord, account_key, person_key, delay_days, scaled_delay
FROM ({LABELLED_ACCOUNTS}) WHERE target_variable = 1
"""
