import csv
import io
import random
import re
from collections import Counter
from datetime import date
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from saletide.columns import PRICE_NUMERIC_COLUMNS
from saletide.functions.csv_fields import field_text, split_raw_fields
from saletide.plans.cleaning import clean_basic_history, game_info_dimension
from saletide.plans.collection import (
    csv_load_report,
    load_price_csv,
    pending_catalog_names,
    reload_ledger_csv,
)
from saletide.plans.daily import sale_episodes
from saletide.sources.csv_records import read_records
from saletide.sources.csv_table import read_csv_table
from saletide.sources.price_csv import CSV_COLUMN_NAMES, read_price_csv
from saletide.sources.tables import read_price_history
from saletide.sources.text_lines import read_lines
from tests.compare import assert_tables_equal, run_reference_query
from tests.market import SPECIAL_CHARS_TITLE, make_price_change, write_market_data

HEADER = "app_id,game_title,date,price,regular_price,sales_percentage,shop_id,shop_name,currency"


def split(line: str) -> list[str | None] | None:
    """Parse a line into fields with ``csv.reader``, or return None if it has an unclosed quote."""
    records = list(csv.reader([line, "next line"]))
    return [field or None for field in records[0]] if len(records) == 2 else None


def test_field_splitting_matches_stdlib(spark):
    lines = [
        "".join(chars)
        for length in range(1, 7)
        for chars in product('é ,"', repeat=length)
    ]
    lines.append(",".join(['"' + 'a""' * 20_000 + '"', *"b" * 5000]))
    fields = F.transform(split_raw_fields(F.col("line")), field_text)
    result = (
        spark.createDataFrame(pa.table({"line": lines}))
        .select("line", fields)
        .collect()
    )
    assert dict(result) == {line: split(line) for line in lines}


def classify_line(header: str, line: str) -> tuple[str, tuple | None]:
    fields = split(line)
    if line in ("", header):
        return "skipped_lines", None
    if fields is None or len(fields) != len(split(header)):
        return "malformed_lines", None
    row = {
        name: fields[split(header).index(column)]
        for name, column in CSV_COLUMN_NAMES.items()
    }
    try:
        row["record_date"] = row["record_date"] and date.fromisoformat(
            row["record_date"]
        )
    except ValueError:
        return "bad_date_lines", None
    for name in PRICE_NUMERIC_COLUMNS:
        row[name] = (
            float(row[name])
            if re.fullmatch(r" *-?[\d.]+(e\d+)? *", row[name] or "")
            else None
        )
    return "loaded_rows", tuple(row.values())


def test_csv_load_matches_line_by_line_reference(spark, rough_dir):
    headers = {}
    expected_counts = Counter()
    expected_rows = set()
    for line in (
        pq.read_table(f"{rough_dir}/price_csv_lines.parquet")
        .sort_by("line_id")
        .to_pylist()
    ):
        line_id, name, text = line.values()
        if name not in headers:
            headers[name] = text
            continue
        expected_counts[name, "data_lines"] += 1
        if set(CSV_COLUMN_NAMES.values()) <= set(split(headers[name])):
            outcome, row = classify_line(headers[name], text)
            expected_counts[name, outcome] += 1
            if row:
                expected_rows.add((line_id, name, *row))
    assert (
        expected_rows
        and set(load_price_csv(spark, rough_dir).collect()) == expected_rows
    )
    report_df = csv_load_report(spark, rough_dir)
    actual_counts = {
        (row.file_name, name): row[name]
        for row in report_df.collect()
        for name in report_df.columns[4:]
    }
    assert Counter(actual_counts) == expected_counts


def test_validates_each_file_independently(spark, tmp_path):
    # The errors in these files are synthetic.
    files = {
        "good.csv": [
            f"{HEADER},is_historical_low,price",
            '1," A, ""B""",2024-01-01,free,1e1,"",61,Shop,USD,True,99',
            "",
            "2,B,2023-02-30,1,1,0,61,Shop,USD,True,99",
            '3,"open,2024-01-01,1,1,0,61,Shop,USD,True,99',
            "4,too,few",
        ],
        "bad.csv": [
            HEADER.replace("date", "Date").removesuffix(",currency"),
            "whatever",
        ],
        "bare.csv": [HEADER],
    }
    exports_dir = tmp_path / "price_exports"
    exports_dir.mkdir()
    for name, lines in files.items():
        (exports_dir / name).write_text("\r\n".join(lines))
    rows = load_price_csv(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert [row[2:] for row in rows] == [
        ("1", ' A, "B"', date(2024, 1, 1), None, 10.0, None, "61", "Shop", "USD")
    ]
    quarantine = spark.read.parquet(str(tmp_path / "out/quarantine")).collect()
    assert {row.line_text[0]: row.reason for row in quarantine} == {
        "2": "bad_date",
        "3": "malformed",
        "4": "malformed",
    }
    assert {
        row.file_name.rsplit("/")[-1]: row[1:]
        for row in csv_load_report(spark, str(tmp_path)).collect()
    } == {
        "good.csv": ("", True, True, 5, 1, 2, 1, 1),
        "bad.csv": ("currency,date", False, False, 1, 0, 0, 0, 0),
        "bare.csv": ("", True, False, 0, 0, 0, 0, 0),
    }
    assert read_price_history(spark, str(exports_dir / "good.csv")).select(
        "seq", "app_id"
    ).collect() == [(2, "1")]
    with pytest.raises(ValueError, match="currency,date"):
        read_price_history(spark, str(exports_dir / "bad.csv"))


def test_missing_path_raises_error(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_price_csv(spark, str(tmp_path / "absent"))


def test_preserves_line_order_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 700)
    for name, numbers in (("a.txt", range(1, 400)), ("b.txt", range(400, 2001))):
        (tmp_path / name).write_text("\n".join(map(str, numbers)))
    lines = read_lines(spark, str(tmp_path)).collect()
    assert sorted((line.line_id, int(line.line_text)) for line in lines) == [
        (n, n) for n in range(1, 2001)
    ]


@pytest.mark.parametrize("header", ["", "appid,name\n"])
def test_reads_csv_catalog_when_ledger_is_missing(spark, tmp_path, header):
    (tmp_path / "app_catalog.csv").write_text(
        header + '1,Zeta\n2," Alpha, II "\n3,Boom!\n,No Id\n5,\n6,Zeta\n'
    )
    queue = pending_catalog_names(spark, str(tmp_path)).orderBy("queue_no").collect()
    assert queue == [("Alpha, II", 1), ("No Id", 2), ("Zeta", 3)]
    assert game_info_dimension(spark, str(tmp_path)).isEmpty()


def test_reads_ledger_from_csv(spark, tmp_path):
    (tmp_path / "game_info.csv").write_text(
        'app_id,game_title,mature,release_date,tags\n570.0,First,True,2020-01-02,"a, b"\n570,Second,no,,\nbroken\n'
    )
    assert game_info_dimension(spark, str(tmp_path)).collect() == [
        ("570", "First", date(2020, 1, 2), 1, 0, 2)
    ]


def test_sale_episodes_from_csv_export_match_reference(spark, sample_dir, tmp_path):
    exported = (
        pq.read_table(f"{sample_dir}/price_history.parquet")
        .sort_by("seq")
        .drop(["seq"])
        .to_pandas()
    )
    exported.rename(columns=CSV_COLUMN_NAMES).to_csv(
        tmp_path / "prices.csv", index=False
    )
    assert_tables_equal(
        sale_episodes(spark, str(tmp_path / "prices.csv")).toArrow(),
        run_reference_query(sample_dir, "sale_episodes"),
    )


def test_csv_cleaning_is_idempotent(spark, tmp_path):
    edge_case_row = make_price_change(
        "2024-01-01",
        game_title=SPECIAL_CHARS_TITLE,
        shop_name="",
        shop_id=None,
        price=1e-7,
    )
    changes = [edge_case_row, make_price_change("2024-01-02")]
    first_run_df = clean_basic_history(
        spark,
        write_market_data(tmp_path, [make_price_change(None), *changes]),
        str(tmp_path / "a"),
        "csv",
    )
    second_run_df = clean_basic_history(
        spark, str(tmp_path / "a/cleaned_history.csv"), str(tmp_path / "b"), "csv"
    )
    expected = [{"seq": seq, **row} for seq, row in enumerate(changes, start=2)]
    for result_df in (first_run_df, second_run_df):
        assert [row.asDict() for row in sorted(result_df.collect())] == expected


def test_ledger_round_trip_preserves_special_characters(spark, tmp_path):
    # These error response bodies are synthetic.
    texts = [
        "".join(tokens)
        for tokens in product(
            ['"', ",", "\n", "\r", "\\", " ", "#", "é😀", "null"], repeat=3
        )
    ]
    texts += ["\uffff", "\x00", "\r", "a\r"]
    base_row = pq.read_table(
        f"{write_market_data(tmp_path, [])}/game_info.parquet"
    ).to_pylist()[0]
    rows = [
        base_row | {"row_no": 7 * n, "query_name": text, "error_text": text}
        for n, text in enumerate(texts)
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "game_info.parquet")
    first_run_df = reload_ledger_csv(spark, str(tmp_path), str(tmp_path / "with space"))
    second_run_df = reload_ledger_csv(spark, str(tmp_path / "with space"))
    expected = [row | {"release_date": date(2018, 6, 1)} for row in rows]
    for result_df in (first_run_df, second_run_df):
        assert [row.asDict() for row in sorted(result_df.collect())] == expected


def test_uses_per_file_headers_and_quarantines_malformed_records(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'name,n\r\nfirst,1\r\ntoo,many,fields\r\nfew\r\n"",x\r\n', encoding="utf-8-sig"
    )
    (tmp_path / "b.csv").write_text('other,n,name\n0,2.0,"two\nlines"\n')
    table = read_csv_table(
        spark, str(tmp_path), "place bigint, name string, n int, absent date", "place"
    )
    assert sorted(table.rows.collect()) == [
        (1, "first", 1, None),
        (2, None, None, None),
        (3, "two\nlines", 2, None),
    ]
    assert sorted(row.record_text.strip() for row in table.malformed.collect()) == [
        "few",
        "too,many,fields",
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_multiline_records_across_file_splits(
    spark, tmp_path, configure, line_end
):
    rng = random.Random(0)
    texts = [
        "".join(
            rng.choices(['"', ",", "\n", "\r\n", "é", '\n7,"x"\n'], k=rng.randint(1, 9))
        )
        for _ in range(3000)
    ]
    texts[1500] = "a field that spans many splits\n" * 400
    with (tmp_path / "large.csv").open("w", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [("n", "text"), *enumerate(texts, 1)]
        )
    configure("spark.sql.files.maxPartitionBytes", 2000)
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 30
    table = read_csv_table(
        spark, str(tmp_path), "place bigint, n bigint, text string", "place"
    )
    assert sorted(table.rows.collect()) == [
        (n, n, text) for n, text in enumerate(texts, 1)
    ]
    assert table.malformed.isEmpty()


def test_record_boundaries_match_stdlib_with_stray_quotes(spark, tmp_path, configure):
    # This malformed CSV content is synthetic.
    content = (
        "".join(random.Random(1).choices(['"', ",", "\n", "a"], k=20_000)) + 'a"\n'
    )
    (tmp_path / "stray.csv").write_text(content)
    configure("spark.sql.files.maxPartitionBytes", 500)
    records_df = read_records(spark, str(tmp_path)).orderBy("record_no")
    actual = records_df.select(
        F.transform(split_raw_fields(F.col("record_text")), field_text)
    ).collect()
    expected = [
        [field or None for field in record or [""]]
        for record in csv.reader(io.StringIO(content))
    ]
    assert [fields for (fields,) in actual] == expected


def test_unclosed_quote_respects_max_record_size(spark, tmp_path):
    (tmp_path / "open.csv").write_text(
        'n,text\n1,fine\n2,"never closed\n' + "3,lost\n" * 500
    )
    records = read_records(spark, str(tmp_path), max_record_bytes=1000).collect()
    assert Counter((row.record_no, row.is_whole) for row in records) == {
        (1, True): 1,
        (2, True): 1,
        (3, False): 501,
    }
    table = read_csv_table(spark, str(tmp_path), "n int, text string")
    assert table.rows.collect() == [(1, "fine")] and table.malformed.count() == 1
