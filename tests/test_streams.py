"""Streams: exactly-once ingest across restarts and late-arriving reviews."""

import os

import pytest

from helpers import item, raw, review
from vitrine import jobs
from vitrine.plans import silver
from vitrine.streaming.ingest import ingest_files, read_ingested
from vitrine.streaming.reviews import keep_reviews_current, read_current_reviews


def land(spark, rows, table, folder, name):
    """Write rows as one Parquet file named ``name`` in ``folder``."""
    df = raw(spark, **{table: rows})[table].coalesce(1)
    tmp = f"{folder}/_staging_{name}"
    df.write.parquet(tmp)
    part = next(f for f in os.listdir(tmp) if f.endswith(".parquet"))
    os.rename(f"{tmp}/{part}", f"{folder}/{name}.parquet")


def test_ingest_appends_each_file_once_across_restarts(spark, scratch):
    source, table, checkpoint = f"{scratch}/in", f"{scratch}/table", f"{scratch}/chk"
    os.makedirs(source)
    batches = [[item(f"o{b}-{i}", 1) for i in range(5)] for b in range(4)]
    batches[1].append(batches[1][0])  # a repeated row stays repeated
    land(spark, batches[0], "order_items", source, "f0")
    land(spark, batches[1], "order_items", source, "f1")
    ingest_files(spark, "order_items", source, table, checkpoint, max_files_per_trigger=1)
    ingest_files(spark, "order_items", source, table, checkpoint)  # restart with nothing new
    land(spark, batches[3], "order_items", source, "f3")
    land(spark, batches[2], "order_items", source, "f2")
    ingest_files(spark, "order_items", source, table, checkpoint)
    got = sorted(tuple(r) for r in read_ingested(spark, "order_items", table).collect())
    want = sorted(tuple(r) for b in batches for r in raw(spark, order_items=b)["order_items"].collect())
    assert got == want


def test_ingest_stops_on_unparsable_file(spark, scratch):
    source, table, checkpoint = f"{scratch}/in", f"{scratch}/table", f"{scratch}/chk"
    os.makedirs(f"{source}/x")
    # A deliberately corrupted export made up for the test: "abc" as an item number.
    with open(f"{source}/x/bad.csv", "w") as f:
        f.write("order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value\n"
                "o1,abc,p1,s1,2018-01-01 00:00:00,1.00,1.00\n")
    with pytest.raises(Exception):
        ingest_files(spark, "order_items", f"{source}/x", table, checkpoint, file_format="csv")
    assert not os.path.exists(table) or read_ingested(spark, "order_items", table).count() == 0


def test_review_stream_matches_batch_cleaning_with_late_rows(spark, scratch):
    source, table, checkpoint = f"{scratch}/in", f"{scratch}/table", f"{scratch}/chk"
    os.makedirs(source)
    first = [review("r1", created="2018-01-05", message="late"), review("r2", score=3), review("r3")]
    second = [review("r1", created="2018-01-02", message="earlier, arrives late"), review("r2", score=3),
              review("r4", created=None)]
    third = [review("r1", created="2018-01-09"), review("r3")]
    land(spark, first, "order_reviews", source, "a")
    keep_reviews_current(spark, source, table, checkpoint)
    assert {r.id_avaliacao: r.comentario for r in read_current_reviews(spark, table).collect()}["r1"] == "late"
    land(spark, second, "order_reviews", source, "b")
    land(spark, third, "order_reviews", source, "c")
    keep_reviews_current(spark, source, table, checkpoint, max_files_per_trigger=1, compact_every=2)
    keep_reviews_current(spark, source, table, checkpoint)  # restart, nothing new
    got = sorted(tuple(r) for r in read_current_reviews(spark, table).collect())
    batch = silver.clean_reviews(raw(spark, order_reviews=first + second + third)["order_reviews"])
    want = sorted(tuple(r) for r in batch.drop("dwh_data_hora_criacao").collect())
    assert got == want


def test_batches_read_again_change_nothing_and_lose_nothing(spark, scratch):
    from vitrine.streaming.reviews import _merge_batch, compact, first_review_state

    def state(*rows):
        return first_review_state(raw(spark, order_reviews=list(rows))["order_reviews"])

    table = f"{scratch}/table"
    merge = _merge_batch(spark, table, compact_every=3)
    merge(state(review("r1"), review("r2")), 0)
    first = sorted(read_current_reviews(spark, table).collect())
    merge(state(review("r1"), review("r2")), 0)  # replayed after a crash
    assert sorted(read_current_reviews(spark, table).collect()) == first
    merge(state(review("r3"), review("r1", created="2017-01-01")), 0)  # a new checkpoint counts from 0 again
    current = {r.id_avaliacao: r for r in read_current_reviews(spark, table).collect()}
    assert sorted(current) == ["r1", "r2", "r3"] and str(current["r1"].data_envio_formulario) == "2017-01-01"
    for k in range(5):
        merge(state(review(f"n{k}")), k + 1)
    compact(spark, table)
    later = {r.id_avaliacao: r for r in read_current_reviews(spark, table).collect()}
    assert len(later) == 8 and later["r1"] == current["r1"]


def test_new_checkpoint_on_an_existing_table_adds_its_reviews(spark, scratch):
    for name in ("a", "b"):
        os.makedirs(f"{scratch}/{name}")
        land(spark, [review(f"r-{name}")], "order_reviews", f"{scratch}/{name}", "f")
        keep_reviews_current(spark, f"{scratch}/{name}", f"{scratch}/table", f"{scratch}/checkpoint-{name}")
    assert sorted(r.id_avaliacao for r in read_current_reviews(spark, f"{scratch}/table").collect()) == ["r-a", "r-b"]


@pytest.mark.parametrize("files", [1, 3])
def test_stream_jobs_read_tables_of_one_or_many_files(spark, scratch, files):
    rows = raw(spark, order_items=[item(f"o{k}") for k in range(9)], order_reviews=[review(f"r{k}") for k in range(9)])
    for name in ("order_items", "order_reviews"):
        if files == 1:
            land(spark, [tuple(r) for r in rows[name].collect()], name, scratch, name)
        else:
            rows[name].repartition(files).write.parquet(f"{scratch}/{name}.parquet")
    assert jobs.stream_ingest_order_items(spark, scratch).count() == 9
    assert jobs.stream_dedup_reviews(spark, scratch).count() == 9


def test_review_stream_reads_csv_exports_with_line_breaks(spark, scratch):
    source, table, checkpoint = f"{scratch}/in", f"{scratch}/table", f"{scratch}/chk"
    os.makedirs(source)
    header = "review_id,order_id,review_score,review_comment_title,review_comment_message,review_creation_date," \
             "review_answer_timestamp\n"
    # Made-up survey answers: a quoted comment with a line break and quotes, an empty title, a late earlier answer.
    with open(f"{source}/a.csv", "w", encoding="utf-8") as f:
        f.write(header + 'r1,o1,5,"","bom, ""sim""\nchegou",2018-01-10,2018-01-11 10:00:00\n'
                         "r2,o2,,,,2018-01-12,2018-01-13 09:30:00\n"
                         'r3,o3,3,"","linha um\r\nlinha dois",2018-01-12,2018-01-13 09:30:00\n')
    keep_reviews_current(spark, source, table, checkpoint, file_format="csv", file_glob="*.csv")
    with open(f"{source}/b.csv", "w", encoding="utf-8") as f:
        f.write(header + "r1,o1,4,ok,antes,2018-01-09,2018-01-11 08:00:00\n")
    keep_reviews_current(spark, source, table, checkpoint, file_format="csv", file_glob="*.csv")
    got = {r.id_avaliacao: r for r in read_current_reviews(spark, table).collect()}
    assert (got["r1"].nota, got["r1"].comentario, str(got["r1"].data_envio_formulario)) == (4, "antes", "2018-01-09")
    assert (got["r2"].nota, got["r2"].titulo, got["r2"].comentario) == (None, "N/SA", "N/SA")
    assert (got["r3"].titulo, got["r3"].comentario) == ("", "linha um\r\nlinha dois")
    assert len(got) == 3


def test_review_stream_uses_rocksdb_state_and_leaves_the_session_alone(spark, scratch):
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    source, table, checkpoint = f"{scratch}/in", f"{scratch}/table", f"{scratch}/chk"
    os.makedirs(source)
    land(spark, [review("r1"), review("r2")], "order_reviews", source, "a")
    keep_reviews_current(spark, source, table, checkpoint)
    assert spark.conf.get(key, None) == before
    assert os.path.isdir(f"{checkpoint}/state")
    assert sorted(r.id_avaliacao for r in read_current_reviews(spark, table).collect()) == ["r1", "r2"]
