"""Jobs compared row for row with the SQL statements of their results."""

import pytest

from edgestream.plans import controlled, graph, social
from edgestream.streaming import jobs

from .helpers import bag, duck_rows

CASES = {
    "edge_summary": (graph.edge_summary, graph.EDGE_SUMMARY_SQL),
    "vertex_summary": (graph.vertex_summary, graph.VERTEX_SUMMARY_SQL),
    "relation_summary": (graph.relation_summary, graph.RELATION_SUMMARY_SQL),
    "vertex_weights": (graph.vertex_weights, graph.VERTEX_WEIGHTS_SQL),
    "merge_relations": (graph.merge_relations, graph.MERGE_RELATIONS_SQL),
    "split_self_loops": (graph.split_self_loops, graph.SPLIT_SELF_LOOPS_SQL),
    "summary_graph": (graph.summary_graph, graph.SUMMARY_GRAPH_SQL),
    "filter_summary": (graph.filter_summary, graph.FILTER_SUMMARY_SQL),
    "graph_size": (graph.graph_size, graph.GRAPH_SIZE_SQL),
    "endpoints": (graph.endpoints, graph.ENDPOINTS_SQL),
    "flatten_edges": (graph.flatten_edges, graph.FLATTEN_EDGES_SQL),
    "filter_vertices": (graph.filter_vertices, graph.FILTER_VERTICES_SQL),
    "filter_edges": (graph.filter_edges, graph.FILTER_EDGES_SQL),
    "subgraph": (graph.subgraph, graph.SUBGRAPH_SQL),
    "subgraph_substring": (graph.subgraph_substring, graph.SUBGRAPH_SUBSTRING_SQL),
    "sliding_windows": (graph.sliding_windows, graph.SLIDING_WINDOWS_SQL),
    "batch_frames": (graph.batch_frames, graph.BATCH_FRAMES_SQL),
    "busiest_vertices": (graph.busiest_vertices, graph.BUSIEST_VERTICES_SQL),
    "tag_daily_activity": (graph.tag_daily_activity, graph.TAG_DAILY_ACTIVITY_SQL),
    "user_touch_windows": (graph.user_touch_windows, graph.USER_TOUCH_WINDOWS_SQL),
    "late_edges": (graph.late_edges, graph.LATE_EDGES_SQL),
    "closed_windows": (jobs.closed_windows, jobs.CLOSED_WINDOWS_SQL),
    "stream_vertex_weights": (jobs.stream_vertex_weights, jobs.STREAM_VERTEX_WEIGHTS_SQL),
    "control_history": (controlled.control_history, controlled.CONTROL_HISTORY_SQL),
    "control_rejects": (controlled.control_rejects, controlled.CONTROL_REJECTS_SQL),
    "control_epochs": (controlled.control_epochs, controlled.CONTROL_EPOCHS_SQL),
    "mode_runs": (controlled.mode_runs, controlled.MODE_RUNS_SQL),
    "social_rejects": (social.social_rejects, social.SOCIAL_REJECTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    job, statement = CASES[name]
    df = job(spark, data_dir)
    cols, rows = duck_rows(data_dir, statement)
    assert df.columns == cols
    assert bag(df.collect()) == bag(rows)
