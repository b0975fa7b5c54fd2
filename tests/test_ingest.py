"""Test raw file ingestion. All file contents, including malformed ones, are synthetic."""

import csv
import io
import math
import random
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from barcast.functions.csv_text import split_fields
from barcast.operators import file_reports, inference, ingest
from barcast.plans import etl
from barcast.plans.restore import restore_files
from barcast.schemas import LINES_SCHEMA, NUMERIC_COLUMNS, SchemaError
from barcast.settings import BLOCK_ROWS
from barcast.sources.local import create_local_dataframe
from barcast.sources.paths import SharedPath
from barcast.sources.raw_files import copy_unlisted, read_lines
from barcast.sources.tables import read_table
from barcast.streaming.prices import ingest_files
from tests.support import (
    HEADER,
    assert_same_rows,
    bar,
    bars_table,
    day,
    collect_rows,
    write_archive,
)


def lines_table(spark, files):
    """Build a DataFrame of raw lines from ``{"folder/name": [lines]}``, in reverse line order."""
    records = [
        (*path.split("/", 1), text) for path, lines in files.items() for text in lines
    ]
    rows = [
        dict(zip(LINES_SCHEMA.names, (7 * i - 20, *record)))
        for i, record in enumerate(records)
    ]
    return ingest.tag_asset_class(
        create_local_dataframe(spark, rows[::-1], LINES_SCHEMA)
    )


def line(day_no, volume="6", adj_close="5"):
    return f"{day(day_no)},1,2,3,4,{adj_close},{volume}"


def classify_sample_lines(spark, *lines):
    return ingest.classify_lines(lines_table(spark, {"stocks/A.csv": lines})).orderBy(
        "line_id"
    )


def test_parses_numeric_formats(spark):
    numbers = {
        "12.": 12,
        ".5": 0.5,
        "+7": 7,
        " -1.5E+03 ": -1500,
        '"8"': 8,
        "1e999": math.inf,
    }
    numbers |= {
        "-INF": -math.inf,
        "+Infinity": math.inf,
        "0.30000000000000004": 0.1 + 0.2,
    }
    missing = ["", '""', "NA", "#N/A N/A", "nan", "-1.#IND", '"null"']
    invalid = [
        "7.5d",
        "0x1F",
        "12.5K",
        '"1,200"',
        "Null",
        " ",
        " NA",
        "NAN",
        "1e",
        ".",
        "−3",
        "1\t",
    ]
    result = classify_sample_lines(
        spark, HEADER, *(line(0, text) for text in [*numbers, *missing, *invalid])
    )
    assert collect_rows(result.select("volume", "bad_column")) == (
        [(number, None) for number in numbers.values()]
        + [(None, None)] * len(missing)
        + [(None, "Volume")] * len(invalid)
    )


def test_split_fields_round_trips_csv_writer_output(spark):
    rng = random.Random(0)
    tokens = ["", ",", '"', " ", "1.5", "ü", "\\", "$1", "\u2028", "'"]
    records = [
        [
            "".join(rng.choices(tokens, k=rng.randrange(4)))
            for _ in range(rng.randrange(1, 6))
        ]
        for _ in range(2000)
    ]
    buffer = io.StringIO()
    for record in records:
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(buffer, quoting=quoting, lineterminator="\n").writerow(record)
    lines = lines_table(spark, {"stocks/A.csv": buffer.getvalue().split("\n")[:-1]})
    fields = lines.orderBy("line_id").select(split_fields(lines["line_text"]))
    assert collect_rows(fields) == [(record,) for record in records]


def test_parses_only_complete_valid_iso_dates(spark):
    invalid = [
        "2023-02-29",
        "2020-07",
        "2020-1-2",
        " 2020-01-02",
        "2020-01-02T10",
        "0000-01-01",
        "",
    ]
    result = classify_sample_lines(
        spark, HEADER, *(f"{text},1" for text in ["2024-02-29", *invalid])
    )
    assert collect_rows(result.select("trade_date", "reason")) == (
        [(date(2024, 2, 29), None)] + [(None, None)] * len(invalid)
    )


def test_maps_fields_by_name_with_bom_crlf_quotes_and_blank_lines(spark):
    result = classify_sample_lines(
        spark,
        "\ufeff",
        "\r",
        '\ufeff"Volume",Note,Date,Adj Close,Close,Low,High,Open\r',
        '6,"said ""a,b""' + "x" * 50_000 + '",2020-01-01,5,4,3,2,1\r',
        "",
        "6,,2020-01-02",
    )
    assert collect_rows(result.select("trade_date", *NUMERIC_COLUMNS, "reason")) == [
        (day(0), 1, 2, 3, 4, 5, 6, None),
        (day(1), None, None, None, None, None, 6, None),
    ]


def test_rejected_lines_report_first_matching_reason(spark):
    files = {
        "stocks/A.csv": [HEADER, line(0, "x") + ",", line(0, "x", "y") + "\r", HEADER],
        "stocks/B.csv": ["Date,Open,High,Low,Close,Volume", line(0)],
        "stocks/A.csv.bak": [HEADER, "x,y"],
        "bonds/A.csv": [HEADER, "x,y"],
    }
    rejected = ingest.get_rejected_lines(
        ingest.classify_lines(lines_table(spark, files))
    )
    assert collect_rows(
        rejected.orderBy("line_id").select("line_text", "reason", "bad_column")
    ) == [
        (line(0, "x") + ",", "too_many_fields", None),
        (line(0, "x", "y") + "\r", "bad_number", "Adj Close"),
        (HEADER, "bad_number", "Open"),
        (line(0), "bad_header", None),
    ]


def test_special_file_names_round_trip_through_filesystem(spark, tmp_path):
    names = [
        "BRK.A",
        "UTX#",
        "AGM$A",
        "A B",
        "A+B",
        "A%20B",
        "Q, P",
        "X=F",
        "^GS",
        "NA",
        "007",
    ]
    names += ["brk.a", "a.csv.b", "_hidden", ".dot", "", "NY:A", "[a]*", "{b}", "süd"]
    files = {f"stocks/{name}.csv": [HEADER, line(0)] for name in names}
    files |= {"etfs/NA.csv": [HEADER, line(0)], "etfs/NA.csv.tmp": [HEADER, line(0)]}
    folders = restore_files(lines_table(spark, files), str(tmp_path / "raw files"))
    assert all((tmp_path / "raw files" / path).is_file() for path in files)
    prices = etl.build_prices(spark, folders, str(tmp_path / "prices"), strict=True)
    ingest_files(spark, folders, str(tmp_path / "stream")).awaitTermination()
    for df in (prices, read_table(spark, str(tmp_path / "stream/prices"))):
        assert_same_rows(
            df.select("security_name", "symbol", "series"),
            [("stocks", name.split(".")[0], name) for name in names]
            + [("ETFs", "NA", "NA")],
        )


def test_unlisted_files_are_copied_once_on_executors(spark, tmp_path, monkeypatch):
    encoded_names = {".DJI.csv": ".DJI.csv", "N:A.csv": "N%3AA.csv"}
    encoded_names |= {"_a %20#ü.csv": "_a+%2520%23%C3%BC.csv"}
    files = {
        f"stocks/{name}": [HEADER, *[line(0, name)] * 50_000] for name in encoded_names
    }
    folders = write_archive(tmp_path / "raw files", files)
    monkeypatch.setattr(
        SharedPath, "copy", lambda *_: pytest.fail("copied outside a task")
    )
    copy_unlisted(spark, folders, str(tmp_path / "stand ins"))
    copies = (tmp_path / "stand ins/class-stocks/parts").iterdir()
    assert {copy.name: copy.read_bytes() for copy in copies} == {
        f"00000-{encoded}": (tmp_path / "raw files/stocks" / name).read_bytes()
        for name, encoded in encoded_names.items()
    }

    monkeypatch.setattr(
        spark, "createDataFrame", lambda *_: pytest.fail("nothing is left to copy")
    )
    copy_unlisted(spark, folders, str(tmp_path / "stand ins"))


def test_reads_unlisted_files_from_hadoop_only_filesystem(spark, tmp_path, caplog):
    write_archive(tmp_path, {"stocks/.DJI.csv": [HEADER, line(0)]})
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.raw.link./in", tmp_path.as_uri()
    )
    lines = read_lines(spark, {"stocks": "viewfs://raw/in/stocks"}).orderBy("line_id")
    assert collect_rows(lines.select("line_text")) == [(HEADER,), (line(0),)]
    assert "tasks could not copy" in caplog.text


def test_restore_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="not a file name"):
        restore_files(
            lines_table(spark, {"stocks/../A.csv": [HEADER]}), str(tmp_path / "raw")
        )
    assert not (tmp_path / "raw/A.csv").exists()


def test_preserves_line_order_across_part_files_and_input_splits(
    spark, configure, tmp_path
):
    configure(BLOCK_ROWS, 700)
    configure("spark.sql.files.maxPartitionBytes", 3000)
    csv_lines = [HEADER, *(line(i % 9, str(i)) for i in range(2000))]
    folders = restore_files(
        lines_table(spark, {"etfs/A B.csv": csv_lines}), str(tmp_path)
    )
    lines = read_lines(spark, folders)
    assert len(list((tmp_path / "etfs/parts").iterdir())) > 1
    assert not (tmp_path / "etfs/A B.csv").exists()
    assert lines.rdd.getNumPartitions() > 10
    assert collect_rows(lines.orderBy("line_id").select("file_name", "line_text")) == [
        ("A B.csv", text) for text in csv_lines
    ]


def test_header_detection_is_stable_when_parallelism_drops_mid_load(
    spark, configure, tmp_path
):
    files = {f"stocks/S{n}.csv": [HEADER, *map(line, range(n))] for n in range(20)}
    lines = read_lines(spark, write_archive(tmp_path, files))
    file_metadata = ingest.describe_files(lines)
    configure("spark.sql.leafNodeDefaultParallelism", 1)
    assert (
        collect_rows(ingest.classify_lines(lines, file_metadata).select("reason"))
        == [(None,)] * 190
    )


def test_load_does_not_materialize_raw_lines(spark, tmp_path, monkeypatch):
    row_counts = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(self, path, **options):
        original_parquet(self, path, **options)
        row_counts.append(spark.read.parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    files = {"stocks/A.csv": [HEADER, *map(line, range(500)), line(0, "x")]}
    etl.build_prices(spark, write_archive(tmp_path, files), str(tmp_path / "prices"))
    assert sorted(row_counts) == [1, 1, 500]


def test_strict_load_aborts_and_lenient_load_quarantines_bad_lines(spark, tmp_path):
    folders = write_archive(
        tmp_path, {"stocks/A.csv": [HEADER, line(0), line(0), line(1, "x")]}
    )
    output = tmp_path / "out/prices"
    with pytest.raises(etl.RejectedLinesError, match="A.csv for bad_number"):
        etl.build_prices(spark, folders, str(output), strict=True)
    assert not output.parent.exists()

    assert etl.build_prices(spark, folders, str(output)).count() == 2
    quarantine = spark.read.parquet(f"{output}_quarantine")
    assert collect_rows(quarantine.select("file_name", "reason")) == [
        ("A.csv", "bad_number")
    ]


def test_build_features_accepts_loaded_prices_and_rejects_invalid_schema(
    spark, tmp_path
):
    folders = write_archive(
        tmp_path, {"stocks/A.csv": [HEADER, line(1, "30"), line(0, "10")]}
    )
    prices = etl.build_prices(spark, folders, str(tmp_path / "prices"))
    features = etl.build_features(prices, str(tmp_path / "features"), window=2)
    averages = features.select("trade_date", "vol_moving_avg")
    assert_same_rows(averages, [(day(0), None), (day(1), 20.0)])

    bars = bars_table(spark, [bar(1, 0)])
    invalid_bars = bars.drop("symbol").withColumn(
        "volume", bars["volume"].cast("string")
    )
    with pytest.raises(
        SchemaError, match="symbol is missing; volume is string, not double"
    ):
        etl.build_features(invalid_bars, str(tmp_path / "features"))


def test_reload_overwrites_instruments_and_skips_malformed_files(spark, tmp_path):
    names = ("KEPT", "FIXED", "EMPTIED", "BROKEN")
    loaded = {f"stocks/{name}.csv": [HEADER, line(0), line(1)] for name in names}
    resent = {
        "stocks/FIXED.csv": [HEADER, line(0, "7")],
        "stocks/EMPTIED.csv": [HEADER],
        "stocks/BROKEN.csv": ["<html>"],
        "etfs/KEPT.csv": [HEADER, line(0, "8")],
    }
    output = str(tmp_path / "out")
    etl.publish_archive(lines_table(spark, loaded), output)
    expected = [("KEPT", 6.0, 1), ("BROKEN", 6.0, 1)] * 2 + [
        ("FIXED", 7.0, 2),
        ("KEPT", 8.0, 2),
    ]
    for _ in range(2):
        features = etl.reload_resent_files(
            spark, write_archive(tmp_path, resent), output, 2
        )
        for df in (features, read_table(spark, f"{output}/prices")):
            assert_same_rows(df.select("series", "volume", "delivery"), expected)
    broken_files = read_table(spark, f"{output}/deliveries/2/broken_files")
    assert collect_rows(broken_files.select("file_name")) == [("BROKEN.csv",)]


def test_audit_reports_every_file_status(spark):
    files = {
        "stocks/A.csv": [
            HEADER,
            line(2),
            ",1",
            line(0, "x"),
            line(1),
            "",
            line(1),
            line(3),
        ],
        "stocks/B.csv": ["", "\r"],
        "stocks/C.csv": [HEADER],
        "stocks/D.txt": [HEADER, line(0)],
    }
    assert_same_rows(
        file_reports.audit_files(lines_table(spark, files)).drop("folder"),
        [
            ("A.csv", "loaded", 8, 5, 1, 1, day(1), day(3), 1, 1),
            ("B.csv", "bad_header", 2, 0, 0, 0, None, None, 0, 0),
            ("C.csv", "empty", 1, 0, 0, 0, None, None, 0, 0),
            ("D.txt", "ignored", 2, 0, 0, 0, None, None, 0, 0),
        ],
    )


def test_single_mismatched_value_widens_inferred_type(spark):
    lines = [
        'a,"b,1",c,d,e',
        " +1 ,1,2020-01-01,1,NA,extra",
        "007,inf,2020-02-29,2020-01-01",
        "NA",
    ]
    result = inference.infer_file_schemas(lines_table(spark, {"etfs/A.csv": lines}))
    assert_same_rows(
        result.drop("folder", "file_name"),
        [
            (1, "a", "integer", 2, 1),
            (2, "b,1", "double", 2, 1),
            (3, "c", "date", 2, 1),
            (4, "d", "string", 2, 1),
            (5, "e", "empty", 0, 3),
        ],
    )


def test_diff_deliveries_compares_parsed_values_of_last_line_per_date(spark):
    loaded = {
        "stocks/A.csv": [HEADER, line(0), line(1, ""), line(2, "1"), line(2), line(3)]
    }
    resent = {
        "stocks/A.csv": [
            HEADER,
            line(1, "NA"),
            line(2, '"6e0"'),
            line(3, "7", ""),
            line(4),
        ]
    }
    result = file_reports.diff_deliveries(
        lines_table(spark, loaded), lines_table(spark, resent)
    )
    assert_same_rows(
        result.select(
            "trade_date", "change_type", "changed_columns", "old_volume", "new_volume"
        ),
        [
            (day(0), "removed", None, 6.0, None),
            (day(3), "changed", "adj_close,volume", 6.0, 7.0),
            (day(4), "added", None, None, 6.0),
        ],
    )
