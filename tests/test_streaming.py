"""Stream jobs: files arriving in batches, restarts, and equality with the batch result."""

import os
import shutil
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from factorlab.session import job_dir
from factorlab.sources import lines as L
from factorlab.streaming import jobs


def _copy_tables(data_dir, names):
    folder = tempfile.mkdtemp(prefix="factorlab-stream-")
    for n in names:
        shutil.copy(os.path.join(data_dir, f"{n}.parquet"), os.path.join(folder, f"{n}.parquet"))
    return folder


def test_rating_ingest_over_arriving_files_and_restarts(spark, sf0001):
    data = _copy_tables(sf0001, ["rating_lines"])
    landing = tempfile.mkdtemp(prefix="factorlab-landing-")
    table = pq.read_table(os.path.join(data, "rating_lines.parquet"))
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(landing, "part-0.parquet"))
    first = jobs.rating_lines_stream_ingest(spark, data, source=landing).count()
    pq.write_table(table.slice(half), os.path.join(landing, "part-1.parquet"))
    jobs.rating_lines_stream_ingest(spark, data, source=landing)
    again = jobs.rating_lines_stream_ingest(spark, data, source=landing)
    batch = L.judge_rating_lines(spark.read.parquet(os.path.join(data, "rating_lines.parquet")))
    expected = batch.where("reason IS NULL").select("line_id", "file", "user_id", "item_id", "rating", "rated_at")
    assert 0 < first < again.count()
    assert again.count() == again.select("line_id").distinct().count()
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, expected.collect()))


def test_point_stream_equals_batch_assignment(spark, sf0001):
    from factorlab.plans import clustering

    data = _copy_tables(sf0001, ["point_lines", "saved_centers", "user_factors", "item_factors"])
    streamed = jobs.point_stream_assign(spark, data)
    batch = clustering.assigned_points(spark, data).select("point_id", "cluster", "sq_dist")
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))


def test_requests_that_arrive_months_late_are_answered_once(spark, sf0001):
    data = _copy_tables(sf0001, ["api_requests", "user_factors", "item_factors", "saved_centers", "rating_lines"])
    landing = tempfile.mkdtemp(prefix="factorlab-late-")
    # Made-up requests: two good ones, one of them late and repeated, and a late bad one.
    vector = "[" + ",".join(["1.0"] * 8) + "]"
    good = '{"name": "pts", "vector": %s}' % vector
    files = [[(1, "2025-06-30", good)], [(2, "2025-01-01", good), (3, "2025-01-02", "{")], [(2, "2025-01-01", good), (3, "2025-01-02", "{")]]
    schema = pq.read_schema(os.path.join(data, "api_requests.parquet"))
    for k, rows in enumerate(files):
        frame = pd.DataFrame([(i, pd.Timestamp(day), "/kmeans/predict", body) for i, day, body in rows], columns=["request_id", "received_at", "route", "body"])
        pq.write_table(pa.Table.from_pandas(frame[schema.names], preserve_index=False).cast(schema), os.path.join(landing, f"part-{k}.parquet"))
        answers = jobs.request_stream_answers(spark, data, source=landing)
    assert sorted(r["request_id"] for r in answers.collect()) == [1, 2]
    quarantine = job_dir(spark, "request_stream_answers", landing) + "/quarantine"
    assert [r["request_id"] for r in spark.read.parquet(quarantine).collect()] == [3]
