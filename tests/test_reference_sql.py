"""Every job that has reference SQL returns the same rows as DuckDB on the same tables."""

import pytest

from gridpulse.plans import activity_jobs as A
from gridpulse.plans import grid_jobs as G
from gridpulse.plans import ingest_jobs as I
from gridpulse.plans import place_jobs as P
from gridpulse.plans import snapshot_jobs as S
from gridpulse.plans import stream_jobs as T
from gridpulse.plans import stream_sql as Q
from tests.oracle import compare, duck

BATCH = [
    (G.cell_id, G.CELL_ID_SQL),
    (G.snap_to_center, G.SNAP_TO_CENTER_SQL),
    (G.cell_center, G.CELL_CENTER_SQL),
    (G.assign_cells, G.ASSIGN_CELLS_SQL),
    (G.mercator_xy, G.MERCATOR_XY_SQL),
    (G.bbox_filter, G.BBOX_FILTER_SQL),
    (G.extract_coordinates, G.EXTRACT_COORDINATES_SQL),
    (G.drop_unlocated, G.DROP_UNLOCATED_SQL),
    (G.cell_counts, G.CELL_COUNTS_SQL),
    (G.zero_fill, G.ZERO_FILL_SQL),
    (G.densify_cells, G.DENSIFY_CELLS_SQL),
    (G.cell_counts_by_lang, G.CELL_COUNTS_BY_LANG_SQL),
    (G.multi_resolution_counts, G.MULTI_RESOLUTION_COUNTS_SQL),
    (G.hourly_cell_counts, G.HOURLY_CELL_COUNTS_SQL),
    (G.watch_box_counts, G.WATCH_BOX_COUNTS_SQL),
    (G.late_arrivals, G.LATE_ARRIVALS_SQL),
    (G.heavy_hitter_cells, G.HEAVY_HITTER_CELLS_SQL),
    (G.quarantine_invalid_posts, G.QUARANTINE_INVALID_POSTS_SQL),
    (I.parse_coordinates, I.PARSE_COORDINATES_SQL),
    (I.ingest_posts, I.INGEST_POSTS_SQL),
    (I.ingest_location_text, I.INGEST_LOCATION_TEXT_SQL),
    (I.ingest_post_messages, I.INGEST_POST_MESSAGES_SQL),
    (A.live_snapshot, A.LIVE_SNAPSHOT_SQL),
    (A.top_active_cells, A.TOP_ACTIVE_CELLS_SQL),
    (A.recent_points, A.RECENT_POINTS_SQL),
    (A.hotspot_clusters, A.HOTSPOT_CLUSTERS_SQL),
    (A.trailing_activity, A.TRAILING_ACTIVITY_SQL),
    (A.global_activity_series, A.GLOBAL_ACTIVITY_SERIES_SQL),
    (A.replay_activity_history, A.REPLAY_ACTIVITY_HISTORY_SQL),
    (A.dense_tick_activity, A.DENSE_TICK_ACTIVITY_SQL),
    (A.snapshot_per_poll, A.SNAPSHOT_PER_POLL_SQL),
    (A.heat_points_per_poll, A.HEAT_POINTS_PER_POLL_SQL),
    (A.top_words, A.TOP_WORDS_SQL),
    (P.cell_to_cell_moves, P.CELL_TO_CELL_MOVES_SQL),
    (P.locate_posts_with_fallback, P.LOCATE_POSTS_WITH_FALLBACK_SQL),
    (P.nearest_places, P.NEAREST_PLACES_SQL),
    (P.adaptive_cells, P.ADAPTIVE_CELLS_SQL),
    (P.significant_hotspots, P.SIGNIFICANT_HOTSPOTS_SQL),
    (S.poll_snapshot_age, S.POLL_SNAPSHOT_AGE_SQL),
    (S.publish_snapshot_versions, S.PUBLISH_SNAPSHOT_VERSIONS_SQL),
    (S.live_map_retention, S.LIVE_MAP_RETENTION_SQL),
    (S.latest_per_cell, S.LATEST_PER_CELL_SQL),
    (S.active_cells, S.ACTIVE_CELLS_SQL),
    (S.peak_activity, S.PEAK_ACTIVITY_SQL),
    (S.snapshot_json, S.SNAPSHOT_JSON_SQL),
    (S.serve_active_cells_json, S.SERVE_ACTIVE_CELLS_JSON_SQL),
    (S.snapshot_as_of_batch_time, S.SNAPSHOT_AS_OF_BATCH_TIME_SQL),
    (S.compact_update_log, S.COMPACT_UPDATE_LOG_SQL),
    (S.snapshot_upsert, S.SNAPSHOT_UPSERT_SQL),
    (S.heat_points, S.HEAT_POINTS_SQL),
    (S.heat_intensity, S.HEAT_INTENSITY_SQL),
    (S.heat_surface, S.HEAT_SURFACE_SQL),
    (S.heat_color, S.HEAT_COLOR_SQL),
    (S.render_heat_map, S.RENDER_HEAT_MAP_SQL),
]

STREAMS = [
    (T.post_source, Q.STREAM_POST_SOURCE_SQL),
    (T.sliding_activity, Q.STREAM_SLIDING_ACTIVITY_SQL),
    (T.resume_activity_after_stop, Q.STREAM_SLIDING_ACTIVITY_SQL),
    (T.tumbling_counts, Q.STREAM_TUMBLING_COUNTS_SQL),
    (T.activity_decay, Q.STREAM_ACTIVITY_DECAY_SQL),
    (T.box_sliding_activity, Q.STREAM_BOX_SLIDING_ACTIVITY_SQL),
    (T.windowed_top_words, Q.STREAM_WINDOWED_TOP_WORDS_SQL),
    (T.deduplicate_posts, Q.STREAM_DEDUPLICATE_POSTS_SQL),
    (T.impossible_travel_alerts, Q.STREAM_IMPOSSIBLE_TRAVEL_ALERTS_SQL),
    (T.delete_latency, Q.STREAM_DELETE_LATENCY_SQL),
    (T.author_sessions, Q.STREAM_AUTHOR_SESSIONS_SQL),
    (T.purge_deleted_posts, I.PURGE_DELETED_POSTS_SQL),
    (T.stream_cell_totals, Q.STREAM_CELL_TOTALS_SQL),
    (T.live_map_rejects, Q.STREAM_LIVE_MAP_REJECTS_SQL),
    (T.cell_activity_anomalies, Q.STREAM_CELL_ACTIVITY_ANOMALIES_SQL),
    (T.stream_recent_points, Q.STREAM_RECENT_POINTS_SQL),
    (T.stream_activity_snapshot, Q.STREAM_ACTIVITY_SNAPSHOT_SQL),
    (T.stream_text_activity_snapshot, Q.STREAM_TEXT_ACTIVITY_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("job,sql", BATCH, ids=[j.__name__ for j, _ in BATCH])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_batch_job_matches_sql(spark, small_dir, odd_dir, which, job, sql):
    tables = small_dir if which == "small" else odd_dir
    assert compare(job(spark, tables), duck(tables), sql) is None


@pytest.mark.parametrize("job,sql", STREAMS, ids=[j.__name__ for j, _ in STREAMS])
def test_stream_job_matches_sql(spark, odd_dir, job, sql):
    assert compare(job(spark, odd_dir), duck(odd_dir), sql) is None
