"""Run dates of the daily jobs over the stored tables.

The stored tables reflect loads up to 2024-12-31 and the landed deliveries were
fetched during 2025. The forecast and reporting jobs therefore run as of
2025-01-01, and the loads of the 2025 deliveries at 2026-01-01 07:00. Every job
takes these as keyword arguments, so a scheduler passes its own dates; no job
reads the clock.
"""

import datetime as dt

# Loads of landed deliveries, the history snapshot and the indicator rebuild.
LOAD_RUN_TS = dt.datetime(2026, 1, 1, 7, 0, 0)
# Forecasting, reporting and lookback windows over the stored prices.
FORECAST_AS_OF = dt.date(2025, 1, 1)
FORECAST_RUN_TS = dt.datetime(2025, 1, 1, 7, 0, 0)
# Landed quotes are read for the year before the load date.
LANDED_AS_OF = dt.date(2026, 1, 1)

LOOKBACK_DAYS = 365
HORIZON_DAYS = 14
TREND_MODEL = "trend_v1"
HOLT_MODEL = "holt_damped"

# Dashboard defaults.
SLICE_START = dt.date(2024, 7, 1)
SLICE_END = dt.date(2024, 9, 30)
HISTORY_INSTANT = dt.datetime(2024, 9, 1, 0, 0, 0)
STALE_AS_OF = dt.date(2025, 1, 1)
STALE_DAYS = 5
COVERAGE_AS_OF = dt.date(2024, 12, 28)
BACKTEST_FIRST_CUTOFF = dt.date(2023, 6, 30)
BACKTEST_LAST_CUTOFF = dt.date(2024, 11, 30)

# Tickers that the wide deliveries are fetched for.
WIDE_TICKERS = ("IDXA", "IDXB", "IDXC", "IDXD", "IDXE")

# The indicator model learns from closes before this day and forecasts from it on.
INDICATOR_MODEL_SPLIT = dt.date(2024, 10, 1)
# Fridays whose weekly forecast runs were missed while the 2025 deliveries arrived.
CATCH_UP_FIRST = dt.date(2025, 1, 3)
CATCH_UP_LAST = dt.date(2025, 12, 26)
# The recurring load runs on the first of each month, from the month after the first deliveries until all are in.
MONTHLY_FIRST = dt.date(2025, 2, 1)
MONTHLY_RUNS = 13
# Deliveries fetched in October 2025 turned out faulty and are withdrawn after the load.
FAULTY_START, FAULTY_END = dt.date(2025, 10, 1), dt.date(2025, 11, 1)
WITHDRAW_RUN_TS = dt.datetime(2026, 1, 2, 7, 0, 0)
