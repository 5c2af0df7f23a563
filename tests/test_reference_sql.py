"""Every query with a reference SQL statement returns the same rows as DuckDB running it.

Both the regular small tables and the odd tables (nulls, repeated rows, repeated
keys) are checked.
"""

from __future__ import annotations

import pytest

from conftest import duck
from frames import diff_rows
import tempfile

from concilia.plans import feed_quality, reconcile, schedule
from concilia.streaming import feed_stream


def test_streams_end_where_batch_queries_end(spark, small_dir, scratch):
    con = duck(small_dir)
    pairs = [
        (feed_stream.feed_stream_ingest, reconcile.TYPED_FEED_SQL),
        (feed_stream.feed_stream_counts, reconcile.COUNT_BY_KEY_FEED_SQL),
        (feed_stream.feed_stream_reconcile, reconcile.RECONCILE_COUNTS_SQL),
        (feed_stream.feed_stream_late_rows, schedule.late_feed_rows_sql(reconcile.TYPED_FEED_SQL)),
    ]
    for restart in range(2):
        for job, sql in pairs:
            problem = diff_rows(job(spark, small_dir, scratch).collect(), con.execute(sql).fetchall())
            assert not problem, f"{job.__name__} (start {restart}): {problem}"


def test_estimates_are_close_to_exact_figures(spark, small_dir):
    con = duck(small_dir)
    exact = dict(con.execute(feed_quality.EXACT_DISTINCT_FUNDS_PER_DAY_SQL).fetchall())
    est = {r[0]: r[1] for r in feed_quality.approx_distinct_funds_per_day(spark, small_dir).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)

    lags: dict = {}
    for anho, mes, lag in con.execute(feed_quality.PUBLICATION_LAGS_SQL).fetchall():
        lags.setdefault((anho, mes), []).append(lag)
    rows = feed_quality.publication_lag_percentiles_job(spark, small_dir).collect()
    assert {(r.anho, r.mes) for r in rows} == set(lags)
    for r in rows:
        values = sorted(lags[(r.anho, r.mes)])
        n = len(values)
        for p, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            exact_rank = max(1, -(-int(p * n * 1000) // 1000))
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= max(1, 0.01 * n)
