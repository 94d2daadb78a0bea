"""Jobs against independent DuckDB statements over the stored sf0.01 and odd tables."""

from __future__ import annotations

import os

import pytest

from barpanel.plans import frames, frames_sql, landing, landing_sql, universe, universe_sql
from panel_rows import assert_frames_match, duck

BAR_KEYS = ["ticker", "date", "lastupdated", "close", "open", "high", "low", "volume", "closeadj", "closeunadj"]

CASES = [
    (universe.latest_metrics_job, universe_sql.LATEST_METRICS_SQL,
     ["ticker", "date", "lastupdated", "volumeavg1m", "volumeavg3m", "marketcap"]),
    (universe.listed_common_stocks_job, universe_sql.LISTED_COMMON_STOCKS_SQL,
     ["ticker", "table_name", "permaticker", "category", "isdelisted"]),
    (universe.candidate_tickers_job, universe_sql.CANDIDATE_TICKERS_SQL, ["ticker"]),
    (universe.trading_day_coverage_job, universe_sql.TRADING_DAY_COVERAGE_SQL, ["ticker"]),
    (universe.select_universe_job, universe_sql.SELECT_UNIVERSE_SQL, ["ticker"]),
    (universe.export_filtered_bars_job, universe_sql.EXPORT_FILTERED_BARS_SQL, BAR_KEYS),
    (universe.bars_summary_job, universe_sql.BARS_SUMMARY_SQL, ["rows"]),
    (universe.ticker_history_profile_job, universe_sql.TICKER_HISTORY_PROFILE_SQL, ["ticker"]),
    (universe.metrics_staleness_job, universe_sql.METRICS_STALENESS_SQL, ["ticker"]),
    (universe.universe_coverage_check_job, universe_sql.UNIVERSE_COVERAGE_CHECK_SQL, ["ticker"]),
    (universe.quarantine_bad_bars_job, universe_sql.QUARANTINE_BAD_BARS_SQL, BAR_KEYS),
    (landing.scan_daily_files_job, landing_sql.SCAN_DAILY_FILES_SQL, ["file_name"]),
    (landing.refresh_bars_job, landing_sql.REFRESH_BARS_SQL, BAR_KEYS),
    (landing.ignored_corrections_job, landing_sql.IGNORED_CORRECTIONS_SQL, ["file_name"] + BAR_KEYS),
    (landing.append_metrics_job, landing_sql.APPEND_METRICS_SQL,
     ["ticker", "date", "lastupdated", "volumeavg1m", "volumeavg3m", "marketcap", "ev", "pe", "pb", "ps"]),
    (landing.incremental_price_action_features_job, landing_sql.INCREMENTAL_PRICE_ACTION_FEATURES_SQL, ["ticker", "date"]),
    (landing.ingest_daily_csv_job, landing_sql.INGEST_DAILY_CSV_SQL, ["file_name", "line_no"]),
    (landing.stream_daily_merge_audit_job, landing_sql.STREAM_DAILY_MERGE_AUDIT_SQL, ["file_name", "landed_at"]),
    (landing.daily_update_job, landing_sql.DAILY_UPDATE_SQL, BAR_KEYS),
    (frames.frame_features_job, frames_sql.FRAME_FEATURES_SQL, ["ticker", "date"]),
    (frames.tumbling_frames_job, frames_sql.TUMBLING_FRAMES_SQL, ["ticker", "date"]),
    (frames.frame_remainder_job, frames_sql.FRAME_REMAINDER_SQL, ["ticker", "date"]),
    (frames.ordered_split_job, frames_sql.ORDERED_SPLIT_SQL, ["ticker", "frame_id"]),
    (frames.missing_cell_count_job, frames_sql.MISSING_CELL_COUNT_SQL, ["samples"]),
    (frames.imputation_means_job, frames_sql.IMPUTATION_MEANS_SQL, ["position"]),
    (frames.window_features_job, frames_sql.WINDOW_FEATURES_SQL, ["ticker", "date"]),
    (frames.ticker_year_coverage_job, frames_sql.TICKER_YEAR_COVERAGE_SQL, ["ticker", "year"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,statement,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, statement, keys):
    root = os.path.join(data_root, folder)
    assert_frames_match(job(spark, root), duck(root, statement), keys)


ARRAY_CASES = [
    (frames.build_training_set_job, frames_sql.BUILD_TRAINING_SET_SQL, ["ticker", "frame_id"]),
    (frames.sliding_windows_job, frames_sql.SLIDING_WINDOWS_SQL, ["ticker", "start_date"]),
    (frames.year_remainder_job, frames_sql.YEAR_REMAINDER_SQL, ["ticker", "year"]),
    (frames.build_yearly_windows_job, frames_sql.BUILD_YEARLY_WINDOWS_SQL, ["ticker", "kind", "start_date"]),
    (frames.causal_training_set_job, frames_sql.CAUSAL_TRAINING_SET_SQL, ["ticker", "frame_id"]),
]


def _cells(matrix):
    import numpy as np

    return np.array(
        [np.nan if c is None or c is np.ma.masked else c for row in matrix for c in row], dtype=float
    )


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,statement,keys", ARRAY_CASES, ids=[c[0].__name__ for c in ARRAY_CASES])
def test_array_job_matches_sql(spark, data_root, folder, job, statement, keys):
    import numpy as np

    root = os.path.join(data_root, folder)
    got = job(spark, root).toPandas().sort_values(keys).reset_index(drop=True)
    expected = duck(root, statement).sort_values(keys).reset_index(drop=True)
    assert list(got.columns) == list(expected.columns)
    assert len(got) == len(expected)
    for a, b in zip(got.pop("x"), expected.pop("x")):
        ca, cb = _cells(a), _cells(b)
        assert ca.shape == cb.shape
        assert np.allclose(ca, cb, rtol=1e-6, atol=1e-9, equal_nan=True)
    from panel_rows import _text

    for c in got.columns:
        if c == "y":
            assert np.allclose(got[c].astype(float), expected[c].astype(float), rtol=1e-6, equal_nan=True)
        else:
            assert list(got[c].map(_text)) == list(expected[c].map(_text)), c
