"""Test file sources, the shared scratch directory, and the warehouse and JDBC table stores."""

import gzip
import re
import uuid
from collections import Counter
from itertools import count
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tabcluster.functions.columns import create_local_dataframe
from tabcluster.operators.audit import number_lines
from tabcluster.sources import scratch
from tabcluster.sources.database import Database
from tabcluster.sources.delimited import read_lines_with_position, read_tsv
from tabcluster.sources.files import CommitLog
from tabcluster.sources.warehouse import Warehouse
from tabcluster.streaming.feeds import read_export_stream
from tabcluster.streaming.sinks import run_available_now
from tests.support import get_physical_plan

# Synthetic malformed lines for the header "a, b, c", mapped to their expected parsed rows.
LINES = {
    '1\t\t""': ("1", None, None),
    '2\t"x\ty"\tz': ("2", "x\ty", "z"),
    "3\tq": ("3", "q", None),
    "4\ta\tb\tc": ("4", "a", "b"),
    '5\t"open\tz ': ("5", "open\tz ", None),
    "006\t x \tNaN": ("006", " x ", "NaN"),
    '7\t12" pie\t"a\\"': ("7", '12" pie', "a\\"),
    '8\t "late"\t"\\\\n"': ("8", ' "late"', "\\\\n"),
    "#9\t\\N\tnull": ("#9", "\\N", "null"),
    "a\tb\tc": ("a", "b", "c"),
    "\x1a": ("\x1a", None, None),
    "x\t" * 21_000: ("x", "x", "x"),
    '"say ""hi"""\t' * 21_000: ('say "hi"',) * 3,
}


def test_read_tsv_edge_cases(spark, tmp_path):
    (tmp_path / "export.tsv").write_text("\n".join(["a\tb\tc", "", *LINES, " \t\t"]))
    df = read_tsv(spark, str(tmp_path))
    assert df.dtypes == [(name, "string") for name in "abc"]
    assert df.collect() == list(LINES.values())


def test_only_first_line_of_each_file_is_treated_as_header(spark, tmp_path):
    for i in range(5):
        (tmp_path / f"{i}.tsv").write_text("\n".join(["a\tb"] * (1 + 200 * i)))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1500)
    session.conf.set("spark.sql.files.openCostInBytes", 0)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    assert read_tsv(session, str(tmp_path)).where("b = 'b'").count() == 2000


def test_read_tsv_avoids_python_udfs_shuffles_and_session_changes(spark, tmp_path):
    for i in range(30):
        (tmp_path / f"{i}.tsv").write_text(f"a\tb\n{i}\t1\n" + "a\tb\n" * (i % 2))
    (tmp_path / "other header.tsv").write_text("x\n30\t1")
    (tmp_path / "packed.tsv.gz").write_bytes(gzip.compress(b"a\tb\n31\t1\n"))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionNum", 1)
    original_conf = session.conf.getAll
    df = read_tsv(session, str(tmp_path))
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(df))
    assert df.sparkSession is session and session.conf.getAll == original_conf
    assert df.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism + 1
    expected = Counter({(str(i), "1"): 1 for i in range(32)} | {("a", "b"): 15})
    assert Counter(df.collect()) == Counter(df.coalesce(1).collect()) == expected
    assert df.where("b = '1'").count() == 32 and df.union(df).count() == 94


def test_export_stream_skips_only_first_line_of_each_file(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    for i in range(40):
        (tmp_path / f"inbox/{i}.tsv").write_text(f"a\tb\n{i}\t1\na\tb")
    stream = read_export_stream(spark, str(tmp_path / "inbox"), "a string, b string")
    run_available_now(
        stream.writeStream.format("parquet").option("path", str(tmp_path / "rows")),
        str(tmp_path / "state"),
    )
    assert dict(
        spark.read.parquet(str(tmp_path / "rows")).groupBy("b").count().collect()
    ) == {"1": 40, "b": 40}


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    files = {"a b+%20.txt": [f"line {i}" for i in range(300)], "short.txt": ["", "x"]}
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 500)
    expected = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    assert (
        sorted(number_lines(read_lines_with_position(session, str(tmp_path))).collect())
        == expected
    )


def test_commit_log_returns_latest_complete_record(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    assert commit_log.latest() is None
    (tmp_path / "_draft-of-a-stopped-writer").write_text("{")
    for version in range(1, 12):
        commit_log.append({"number": version})
        assert (commit_log.length(), commit_log.latest()) == (
            version,
            {"number": version},
        )


def make_session_with_checkpoint_dir(spark, checkpoint_dir: str):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set(scratch.CHECKPOINT_SETTING, checkpoint_dir)
    return session


def test_checkpoints_use_directory_from_session_config(spark, tmp_path):
    session = make_session_with_checkpoint_dir(spark, str(tmp_path))
    snapshot = scratch.snapshot(
        session.range(10).selectExpr("repeat('x', 1000) AS text")
    )
    assert snapshot.rows == 10 and 10_000 < snapshot.bytes < 20_000
    assert list(tmp_path.rglob("part-*")) and str(tmp_path) in scratch.new_scratch_path(
        session, "work"
    )


def test_snapshot_sizes_sparse_vectors_by_stored_entries(spark):
    dense_df = spark.range(10).select(
        array_to_vector(F.expr("array_prepend(array_repeat(0D, 9999), 1D)")).alias(
            "dense"
        )
    )
    sparse_df = (
        VectorAssembler(inputCols=["dense"], outputCol="sparse")
        .transform(dense_df)
        .drop("dense")
    )
    empty_bytes, sparse_bytes, dense_bytes = (
        scratch.snapshot(df).bytes for df in (dense_df.limit(0), sparse_df, dense_df)
    )
    assert 0 == empty_bytes < sparse_bytes < 2000 and dense_bytes > 800_000


def test_non_local_master_requires_checkpoint_dir(spark, monkeypatch):
    session = make_session_with_checkpoint_dir(spark, "")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(session)


@pytest.fixture(scope="module")
def database(spark, tmp_path_factory):
    return Database.embedded(spark, str(tmp_path_factory.mktemp("database")))


@pytest.fixture(params=["warehouse", "database"])
def store(request):
    return request.getfixturevalue(request.param)


def test_replace_overwrites_schema_and_rows_of_target_table_only(spark, store):
    rows = [("",), (None,), (" A\t",), (" A\t",), ("\U0001f600" * 20_000,)]
    store.replace("data", "Order", spark.range(3))
    store.replace("data", "other", spark.range(2))
    store.replace("DATA", "order", create_local_dataframe(spark, rows, "`a.b` string"))
    assert store.read("data", "ORDER").columns == ["a.b"]
    assert Counter(store.read("data", "order").collect()) == Counter(rows)
    assert store.read("data", "other").count() == 2


def test_replace_supports_self_overwrite_and_preserves_table_on_failure(spark, store):
    store.replace("data", "kept", spark.range(3))
    store.replace(
        "data", "kept", store.read("data", "kept").selectExpr("id + 10 AS id")
    )
    with pytest.raises(Exception, match="stopped"):
        store.replace(
            "data",
            "kept",
            spark.range(9).selectExpr("if(id = 8, raise_error('stopped'), id) AS id"),
        )
    assert sorted(store.read("data", "kept").collect()) == [(10,), (11,), (12,)]


def test_table_names_are_validated_and_matched_literally(spark, store):
    for name in ["", "9lives", "a-b", "a.b", "x; drop table y", "name\n", "../up"]:
        with pytest.raises(ValueError, match="plain identifier"):
            store.replace("data", name, spark.range(1))
    store.replace("data", "axb", spark.range(1))
    assert not store.exists("data", "a_b") and not store.exists("d_ta", "axb")
    with pytest.raises(LookupError, match="experiments.absent"):
        store.read("experiments", "absent")


@pytest.mark.parametrize("split_on", [None, "id"])
def test_database_reads_are_partitioned_across_connections(spark, database, split_on):
    database.replace("data", "spread", spark.range(0, 4000, 1, 1))
    partition_ids_df = database.read("data", "spread", split_on).selectExpr(
        "spark_partition_id() AS part"
    )
    sizes = partition_ids_df.groupBy("part").count().collect()
    assert (
        len(sizes) == 8
        and sum(size for _, size in sizes) == 4000
        and max(size for _, size in sizes) < 700
    )


def test_database_supports_session_config_and_partitioned_reads_of_externally_written_tables(
    spark, database
):
    url = database.options["url"]
    spark.range(4000).selectExpr("id % 2 AS parity", "id").write.jdbc(
        url, "data.theirs"
    )
    session = spark.newSession()
    assert Database.from_session(session) is None
    session.conf.set("spark.tabcluster.jdbc.url", url)
    assert Database.from_session(session).read("data", "theirs").count() == 4000
    assert (
        Database(spark, url, split_on={"data.Theirs": "id"})
        .read("data", "theirs")
        .rdd.getNumPartitions()
        == 8
    )


def test_task_retries_do_not_duplicate_rows(spark, database, monkeypatch):
    original_save = DataFrameWriter.save

    def save_twice(writer):
        monkeypatch.undo()
        original_save(writer)
        original_save(writer.mode("append"))

    monkeypatch.setattr(DataFrameWriter, "save", save_twice)
    database.replace("data", "retried", spark.range(50).selectExpr("id % 2 AS parity"))
    assert database.read("data", "retried").count() == 50


@pytest.mark.parametrize(
    ("rows_committed", "rewrites"),
    [(10, 0), (0, 1), (4, 1)],
    ids=["all", "none", "some"],
)
def test_task_failure_rewrites_only_incomplete_chunk(
    spark, database, monkeypatch, rows_committed, rewrites
):
    original_options = DataFrameWriter.options
    attempted_files = []
    call_counter = count()

    def fail_once(writer, **kwargs):
        if "dbtable" in kwargs:
            attempted_files.append(writer._df.inputFiles()[0])
            if next(call_counter) == 3:
                original_options(writer._df.limit(rows_committed).write, **kwargs).save(
                    format="jdbc", mode="append"
                )
                raise ConnectionError("the executor is gone")
        return original_options(writer, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "options", fail_once)
    chunked_database = Database(
        spark, database.options["url"], connections=2, part_rows=10
    )
    chunked_database.replace(
        "data", "retried", spark.range(0, 60, 1, 1).selectExpr("id div 2 AS twice")
    )
    assert sorted(Counter(attempted_files).values()) == [1] * 5 + [1 + rewrites]
    assert Counter(chunked_database.read("data", "retried").collect()) == {
        (i,): 2 for i in range(30)
    }


def test_exhausted_retries_preserve_target_and_drop_staging_tables(
    spark, database, monkeypatch
):
    database.replace("data", "steady", spark.range(3))
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        Mock(side_effect=ConnectionError("the database is gone")),
    )
    with pytest.raises(ConnectionError):
        database.replace("data", "steady", spark.range(1))
    assert (
        DataFrameWriter.save.call_count == 3
        and database.read("data", "steady").count() == 3
    )
    tables = spark.read.jdbc(database.options["url"], "sys.systables").collect()
    assert not [row for row in tables if row.TABLENAME.startswith("DRAFT")]


@pytest.mark.parametrize(
    ("kind", "split_on"),
    [("CLOB", None), ("CLOB", ["co de", "name"]), ("VARCHAR(999)", "name")],
)
def test_externally_written_text_tables_are_read_in_balanced_partitions(
    spark, database, kind, split_on
):
    # Synthetic keys, some of which would break SQL if interpolated. A third are null and a third share one value.
    edge_cases = [
        "",
        " ",
        "a",
        "A",
        "a ",
        "o'neil",
        "back\\",
        "'); --",
        "\xe9",
        "\U0001f600",
        "\t",
        "{}",
        "x" * 900,
    ]
    codes = [f"{edge_cases[i % len(edge_cases)]}{i % 3 or ''}" for i in range(300)]
    codes += ["0000"] * 300 + ([None] if kind == "CLOB" else ["none"]) * 300
    rows = [(code, f"name {i * 7 % 450}", "same") for i, code in enumerate(codes)] * 2
    rows += [("y" * 40_000, None, None)] * (kind == "CLOB")
    table_name = f"texts_{uuid.uuid4().hex}"
    writer = create_local_dataframe(
        spark, rows, "`co de` string, name string, constant string"
    ).write
    jdbc_properties = (
        {}
        if kind == "CLOB"
        else {"createTableColumnTypes": f"`co de` {kind}, name {kind}"}
    )
    writer.jdbc(
        database.options["url"], f"data.{table_name}", properties=jdbc_properties
    )

    assert_balanced_partitions(
        database.read("data", table_name, split_on), Counter(rows)
    )
    assert Counter(database.read("data", table_name, "co de").collect()) == Counter(
        rows
    )


@pytest.fixture(scope="module")
def lopsided(spark, database):
    """The rows of the table ``data.lopsided``. In each typed column a third are null and a third are equal."""
    skewed_expr = "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 7 ELSE id - 600 END AS n"
    skewed_df = (
        spark.range(1200)
        .selectExpr("id", skewed_expr)
        .selectExpr(
            "n * n * n * 1000000 AS whole",
            "cast(n / 8 AS decimal(20, 9)) AS exact",
            "float(n / 7) AS narrow",
            "n / 7e200 AS wide",
            "date_add(DATE '2020-01-01', int(n)) AS made",
            "timestamp_micros(n * 1234567) AS seen",
            "string(id * 7 % 1200) AS label",
            "id % 2 = 0 AS flag",
        )
    )
    skewed_df.write.jdbc(database.options["url"], "data.lopsided")
    return Counter(map(tuple, skewed_df.collect()))


def assert_balanced_partitions(df, expected_rows):
    actual_rows = df.selectExpr("*", "spark_partition_id()").collect()
    sizes = Counter(row[-1] for row in actual_rows)
    assert Counter(row[:-1] for row in actual_rows) == expected_rows
    assert len(sizes) == 8 and max(sizes.values()) < 1.3 * expected_rows.total() / 8


@pytest.mark.parametrize("key", ["whole", "exact", "narrow", "wide", "made", "seen"])
def test_numeric_and_temporal_keys_give_balanced_partitions_despite_skew(
    database, lopsided, key
):
    assert_balanced_partitions(
        database.read("data", "lopsided", [key, "label"]), lopsided
    )
    assert Counter(database.read("data", "lopsided", key).collect()) == lopsided


def test_partition_columns_are_chosen_by_cardinality_and_must_be_orderable(
    database, lopsided
):
    assert_balanced_partitions(database.read("data", "lopsided"), lopsided)
    with pytest.raises(ValueError, match="can be split only on"):
        database.read("data", "lopsided", "flag")


def test_outlier_id_does_not_skew_partitions(spark, database):
    ids_df = spark.range(800).selectExpr("if(id = 0, 9223372036854775807, id) AS id")
    ids_df.write.jdbc(database.options["url"], "data.far_ids")
    assert_balanced_partitions(
        database.read("data", "far_ids"), Counter(ids_df.collect())
    )


def test_reads_table_without_orderable_columns(spark, database):
    spark.range(6).selectExpr("id < 2 AS flag").write.jdbc(
        database.options["url"], "data.flags"
    )
    assert Counter(database.read("data", "flags").collect()) == {
        (True,): 2,
        (False,): 4,
    }


def test_reads_empty_and_all_null_text_tables(spark, database):
    for num_rows in (0, 20):
        spark.range(num_rows).selectExpr("string(NULL) AS text").write.jdbc(
            database.options["url"], f"data.dull_{num_rows}"
        )
        assert [
            database.read("data", f"dull_{num_rows}", key).count()
            for key in ("text", None)
        ] == [num_rows, num_rows]


def test_warehouse_tables_are_registered_in_catalog_and_survive_drop_table(
    spark, warehouse
):
    warehouse.replace("fresh", "numbers", spark.range(2))
    warehouse.replace("fresh", "numbers", spark.range(3), {"note": "second"})
    assert spark.table("fresh.numbers").count() == 3
    spark.sql("DROP TABLE fresh.numbers")
    reopened = Warehouse(spark, str(warehouse.root))
    assert reopened.read("fresh", "numbers").count() == 3
    assert reopened.properties("fresh", "numbers") == {"note": "second"}


def test_replace_does_not_drop_managed_table_with_same_name(spark, warehouse):
    spark.range(4).write.saveAsTable("default.managed")
    with pytest.raises(FileExistsError, match="managed table"):
        warehouse.replace("default", "managed", spark.range(1))
    assert (
        spark.table("default.managed").count()
        == warehouse.read("default", "managed").count()
        == 4
    )


@pytest.mark.parametrize("kind", ["table", "view"])
def test_externally_owned_catalog_entries_are_readable_but_never_replaced(
    spark, warehouse, tmp_path, kind
):
    name = f"own_{kind}"
    storage_clause = (
        f"USING parquet LOCATION '{tmp_path / name}'" if kind == "table" else ""
    )
    spark.sql(
        f"CREATE {kind} default.{name} {storage_clause} AS SELECT * FROM range(3)"
    )
    assert (
        warehouse.exists("default", name)
        and warehouse.read("default", name).count() == 3
    )
    with pytest.raises(FileExistsError, match="someone's own"):
        warehouse.replace("default", name, spark.range(1))
    temp_warehouse = Warehouse(spark, str(tmp_path / "temporary"), temporary=True)
    temp_warehouse.replace("default", name, spark.range(1))
    assert (
        temp_warehouse.read("default", name).count() == 1
        and spark.table(f"default.{name}").count() == 3
    )


def test_temporary_warehouse_does_not_replace_persistent_catalog_entry(
    spark, warehouse, tmp_path
):
    temp_warehouse = Warehouse(spark, str(tmp_path / "temporary"), temporary=True)
    for store, num_rows, expected_count in (
        (temp_warehouse, 1, 1),
        (warehouse, 2, 2),
        (temp_warehouse, 3, 2),
    ):
        store.replace("data", "contested", spark.range(num_rows))
        assert spark.table("data.contested").count() == expected_count


def test_appends_are_idempotent_and_attached_files_are_not_modified(
    spark, warehouse, tmp_path
):
    warehouse.replace("data", "growing", spark.range(1))
    assert spark.table("data.growing").count() == 1
    for batch_id in ("first", "first", "second"):
        warehouse.append(
            "data",
            "growing",
            spark.range(1).selectExpr("id", f"'{batch_id}' AS batch"),
            batch_id,
        )
        assert Counter(spark.table("data.growing").collect()) == Counter(
            warehouse.read("data", "growing").collect()
        )
    batch_counts = Counter(
        row.batch for row in warehouse.read("data", "growing").collect()
    )
    assert batch_counts == {None: 1, "first": 1, "second": 1}

    spark.range(1).write.parquet(str(tmp_path / "theirs"))
    original_files = sorted(Path(tmp_path / "theirs").iterdir())
    warehouse.attach("data", "borrowed", str(tmp_path / "theirs"))
    with pytest.raises(ValueError, match="takes no appends"):
        warehouse.append("data", "borrowed", spark.range(1), "batch")
    warehouse.replace("data", "borrowed", spark.range(5))
    assert sorted(Path(tmp_path / "theirs").iterdir()) == original_files


def test_upserts_keep_latest_version_before_and_after_compaction(spark, warehouse):
    expected = {}
    for batch_id, (num_keys, version) in enumerate(
        [(3000, 5), (2, 4), (3, 5), (9000, 1), (1, 9)]
    ):
        updates_df = spark.range(0, num_keys, 1, 1).selectExpr(
            "id", f"{version} AS version", f"{batch_id} AS batch"
        )
        warehouse.upsert("data", "keyed", updates_df, ["id"], ["version"])
        expected |= {
            key: max((version, batch_id), expected.get(key, (0, 0)))
            for key in range(num_keys)
        }
        for df in (warehouse.read("data", "keyed"), spark.table("data.keyed")):
            assert sorted(df.collect()) == [
                (key, *latest) for key, latest in expected.items()
            ]
    with pytest.raises(ValueError, match="not with these keys"):
        warehouse.upsert("data", "keyed", updates_df, ["batch"])
