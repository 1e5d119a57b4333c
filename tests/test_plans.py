"""Physical plans: everything stays JVM-side, windows are partitioned, scans are pruned."""

import contextlib
import io

import pytest

from gridpulse.plans import activity_jobs as A
from gridpulse.plans import grid_jobs as G
from gridpulse.plans import ingest_jobs as I
from gridpulse.plans import snapshot_jobs as S

JOBS = [
    G.cell_id, G.snap_to_center, G.cell_center, G.assign_cells, G.mercator_xy, G.bbox_filter, G.cell_counts,
    G.zero_fill, G.densify_cells, G.cell_counts_by_lang, G.multi_resolution_counts, G.hourly_cell_counts,
    G.watch_box_counts, G.late_arrivals, G.approx_distinct_users_per_cell, G.arrival_lag_quantiles,
    G.heavy_hitter_cells, G.quarantine_invalid_posts, I.parse_coordinates, A.live_snapshot, A.top_active_cells,
    A.recent_points, A.trailing_activity, A.global_activity_series, A.replay_activity_history,
    A.dense_tick_activity, A.snapshot_per_poll, A.heat_points_per_poll, A.top_words, S.latest_per_cell,
    S.active_cells, S.peak_activity, S.snapshot_json, S.snapshot_as_of_batch_time, S.heat_points,
    S.heat_intensity, S.heat_surface, S.heat_color,
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def formatted(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def window_arguments(plan: str):
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if line.startswith("(") and line.rstrip().endswith(" Window"):
            args = next(x for x in lines[i + 1:] if x.startswith("Arguments"))
            yield args


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_partitioned_windows(spark, small_dir, job):
    plan = formatted(job(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)
    for args in window_arguments(plan):
        parts = args.split("], [")
        # Arguments list the window expressions, then the partition and the order
        # columns; an empty list is left out, and an order list names ASC or DESC.
        partitioned = len(parts) >= 3 or not any(k in parts[-1] for k in ("ASC", "DESC"))
        # The top-k report ranks only the k rows its limit kept.
        assert partitioned or job is A.top_active_cells, args


def test_time_bounds_reach_the_scan(spark, small_dir):
    plan = formatted(A.live_snapshot(spark, small_dir, as_of="2026-03-02 14:41:00"))
    scan = next(line for line in plan.splitlines() if line.startswith("PushedFilters"))
    assert "GreaterThanOrEqual(created_at" in scan and "LessThan(created_at" in scan


def test_counts_read_only_needed_columns(spark, small_dir):
    plan = formatted(G.cell_counts(spark, small_dir))
    schema = next(line for line in plan.splitlines() if line.startswith("ReadSchema"))
    assert "text" not in schema and "lang" not in schema and "geo" in schema


@pytest.mark.parametrize("job", [A.snapshot_per_poll, A.heat_points_per_poll], ids=["snapshot", "heat"])
def test_what_polls_saw_is_not_shuffled(spark, small_dir, job):
    # Every poll has up to a row per grid cell: far more than the posts and polls they come from.
    assert "hashpartitioning(poll_id" not in formatted(job(spark, small_dir))
