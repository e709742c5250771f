"""Test multi-split CSV parsing against Python's csv reader. All malformed inputs are synthetic."""

import csv
import io
from functools import partial
from random import Random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from millrace.plans.folders.jobs import load_csv_file
from millrace.sources import csv_records
from millrace.sources.csv_records import read_csv_files
from millrace.storage.tables import VersionedTable
from tests.comparing import assert_rows

SPARK_ERRORS = (PySparkException, Py4JJavaError)


def generate_edge_case_csv(seed: int, num_records: int) -> str:
    random = Random(seed)

    def generate_field() -> str:
        if random.random() < 0.5:
            return random.choice(["", "plain", " é ", '5" pipe', 'a""b', "back\\"])
        tokens = ['""', ",", "\n", "\r\n", "\r", "\n\n", "x,y", "\N{GRINNING FACE}"]
        parts = random.choices(tokens, k=random.choice([0, 3, 9]))
        return (
            '"'
            + "".join(parts) * random.choice([1] * 30 + [200])
            + '"'
            + random.choice([""] * 9 + ['tail"'])
        )

    lines = (
        ",".join(generate_field() for _ in range(random.randint(1, 4)))
        for _ in range(num_records)
    )
    return (
        "a,b\n"
        + "".join(line + random.choice(["\n", "\r\n", "\n\r\n"]) for line in lines)
        + "last,one"
    )


def reference_records(text: str) -> list[tuple]:
    # Split on line feeds only, so that carriage returns do not affect the reader's line numbers.
    reader = csv.reader(io.StringIO(text, newline="\n"))
    start_line = 1
    records = []
    for fields in reader:
        if fields:
            records.append((len(records), start_line, fields))
        start_line = reader.line_num + 1
    return records[1:]


@pytest.fixture
def load(spark, tmp_path):
    paths = {
        "csv_path": str(tmp_path / "t.csv"),
        "tables_dir": str(tmp_path / "tables"),
    }
    return partial(load_csv_file, spark, name="t", **paths)


@pytest.mark.parametrize(
    ("split_bytes", "batch_lines", "broadcast"), [(1500, 10_000, 1000), (9000, 7, 0)]
)
def test_records_are_independent_of_split_boundaries(
    spark, tmp_path, configure, monkeypatch, split_bytes, batch_lines, broadcast
):
    monkeypatch.setattr(csv_records, "BROADCAST_SPLITS", broadcast)
    sizes = {
        "files.maxPartitionBytes": split_bytes,
        "execution.arrow.maxRecordsPerBatch": batch_lines,
    }
    configure({f"spark.sql.{name}": str(size) for name, size in sizes.items()})
    texts = {f"{seed}.csv": generate_edge_case_csv(seed, 700) for seed in range(2)}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode("utf-8-sig"))
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 60_000 // split_bytes
    csv_files = read_csv_files(spark, str(tmp_path))
    result_df = csv_files.records.join(csv_files.files, "file").selectExpr(
        "substring_index(path, '/', -1)",
        "record_no",
        "start_line",
        "transform(fields, field -> nvl(field, ''))",
    )
    assert csv_files.names() == ["a", "b"]
    assert_rows(
        result_df,
        [
            (name, *record)
            for name, text in texts.items()
            for record in reference_records(text)
        ],
    )


def test_declared_and_inferred_schemas_distinguish_empty_strings_from_null(
    tmp_path, load
):
    (tmp_path / "t.csv").write_bytes(
        b'zip,"record\n_no",record_no\r\n007,"",1\n\n"",,2\r\n8," a\r\n",'
    )
    loaded_df = load(schema="record_no int, zip string")
    assert (
        loaded_df.schema.simpleString()
        == "struct<record_no:bigint,start_line:bigint,record_no_:int,zip:string>"
    )
    assert_rows(loaded_df, [(1, 3, 1, "007"), (2, 5, 2, ""), (3, 6, None, "8")])
    assert_rows(
        load(), [(1, 3, 7, "", 1), (2, 5, None, None, 2), (3, 6, 8, " a\r\n", None)]
    )


def test_header_only_file_loads_as_empty_typed_table(tmp_path, load):
    (tmp_path / "t.csv").write_text("a")
    loaded_df = load(schema="a date")
    assert loaded_df.dtypes[2:] == [("a", "date")] and loaded_df.isEmpty()


@pytest.mark.parametrize(
    ("text", "errors", "message"),
    [
        ('a\n1\n"2\n3\n', SPARK_ERRORS, "ends inside a quoted"),
        ("a\n1.5\n", SPARK_ERRORS, "a is int"),
        ("b\n1\n", ValueError, "header"),
    ],
)
def test_malformed_file_fails_without_committing(
    spark, tmp_path, load, text, errors, message
):
    (tmp_path / "t.csv").write_text(text)
    with pytest.raises(errors, match=message):
        load(schema="a int")
    assert VersionedTable(spark, str(tmp_path / "tables"), "t").latest() is None
