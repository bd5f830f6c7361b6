"""Tests for file ingestion and exports. The files are synthetic, and many are intentionally malformed."""

import csv
import hashlib
import io
import random
from datetime import datetime

import pytest

from mainstay.errors import InputError
from mainstay.operators.frames import literal_table
from mainstay.plans import raw_layer
from mainstay.plans.outputs import Results
from mainstay.plans.regional import build_regional_dataset
from mainstay.queries import ingest
from mainstay.schemas import SOURCES, WATER_BREAKS, WATER_MAINS
from mainstay.sources import deliveries
from mainstay.sources.csv_records import RECORDS_PER_BLOCK, build_record_blocks
from mainstay.sources.file_pieces import file_digests
from mainstay.sources.raw import RawLayer, read_source
from mainstay.sources.storage import read_json, write_json
from mainstay.sources.tables import read_csv, read_table, write_csv, write_json_lines
from tests.support import assert_same_rows, data_dir, pipe, report, values


def csv_bytes(source, records, header=None):
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, header or source.columns, extrasaction="ignore")
    writer.writeheader()
    writer.writerows(records)
    return buffer.getvalue().encode()


def parse(content):
    """Parse CSV bytes into records with the standard library, returning None if they are unreadable."""
    try:
        text = content.decode("utf-8-sig")
    except UnicodeDecodeError:
        return None
    terminator = "" if text.endswith("\n") else "\n"
    *records, last_record = csv.reader(
        io.StringIO(f"{text}{terminator}END", newline="")
    )
    return (
        [record or [""] for record in records]
        if text and last_record == ["END"]
        else None
    )


def reference_violations(records, columns):
    if records is None:
        return {("unreadable", "")}
    header = records[0]
    return {
        *(("repeated_column", name) for name in header if header.count(name) > 1),
        *(("missing_column", name) for name in columns if name not in header),
        *(("extra_column", name) for name in header if name not in columns),
        *(
            ("wrong_width", str(row_number))
            for row_number, cells in enumerate(records, 1)
            if len(cells) != len(header)
        ),
    }


def make_files_df(spark, contents):
    rows = [(path, path.split("/")[0], content) for path, content in contents.items()]
    return literal_table(
        spark, rows, "file_path string, delivery string, file_bytes binary"
    )


def deliver(drop_dir, path, content):
    (drop_dir / path).parent.mkdir(parents=True, exist_ok=True)
    (drop_dir / path).write_bytes(content)


def split(spark, contents, files_df=None):
    files_df = files_df or make_files_df(
        spark, {f"{i}/water_mains.csv": content for i, content in enumerate(contents)}
    )
    records_by_file = [[] for _ in contents]
    blocks_df = build_record_blocks(deliveries.add_source_table(files_df))
    for row in deliveries.split_records(blocks_df).orderBy("record_number").collect():
        records = records_by_file[int(row.file_path.split("/")[0])]
        records.append(row.cells)
        assert row.record_number == len(records)
    return [None if records == [None] else records for records in records_by_file]


def collect_load_statuses(report_df):
    return {
        row.file_path: (row.load_status, row.records_loaded)
        for row in report_df.collect()
    }


def test_csv_parsing_matches_standard_library_on_random_files(spark):
    rng = random.Random(3)
    tokens = [
        b"a",
        "é".encode(),
        b",",
        b",",
        b'"',
        b'"',
        b'""',
        b"\n",
        b"\r\n",
        b"\\",
        b" ",
    ]
    contents = [
        b"".join(rng.choices(tokens, k=rng.randrange(14))) for _ in range(3_000)
    ]
    contents += [b"\xef\xbb\xbf" + content for content in contents[:200]] + [
        b"a\xff\n",
        b"\xed\xa0\x80",
    ]
    assert split(spark, contents) == list(map(parse, contents))


def test_parses_long_files_long_cells_and_bare_carriage_returns(spark):
    long_file = b"".join(
        b'%d,"two\nlines"\r\n' % i for i in range(3 * RECORDS_PER_BLOCK + 1)
    )
    long_cell = b'"' + b'say ""hi"",\n' * 9_000 + b'"'
    assert split(spark, [long_file, long_cell, b"a\rb,c\r"]) == [
        parse(long_file),
        parse(long_cell),
        [["a\rb", "c\r"]],
    ]


def test_small_input_splits_preserve_records_and_checksums(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "3",
            "spark.sql.files.maxPartitionNum": "8",
        }
    )
    rng = random.Random(4)
    tokens = [b"a", "é😀".encode(), b",", b',"', b'"', b'""', b"\n", b"\n", b"\r\n"]
    contents = [b"".join(rng.choices(tokens, k=rng.randrange(40))) for _ in range(150)]
    contents += [
        b"",
        b"\n",
        b"a\n\xff\nb\n",
        b'"a\n\nb\r\n",c\r\nd',
        b"a\n\xef\xbb\xbfb",
    ]
    contents += [b"\xef\xbb\xbf" + content for content in contents[-25:]]
    for i, content in enumerate(contents):
        deliver(tmp_path / "a+b %41", f"{i}/water_mains.csv", content)
    files_df = deliveries.read_drop_folder(spark, str(tmp_path / "a+b %41"))
    assert files_df.count() > 5 * len(contents) and split(
        spark, contents, files_df
    ) == list(map(parse, contents))
    digests = {
        int(row.file_path.split("/")[0]): row[1:]
        for row in file_digests(files_df).collect()
    }
    assert digests == {
        i: (len(content), hashlib.sha256(content).hexdigest())
        for i, content in enumerate(contents)
    }


def test_later_delivery_with_colliding_object_ids_preserves_existing_ids(
    spark, tmp_path
):
    def load_and_get_ids(path, **object_ids):
        records = [
            report(event_id, "p", source_object_id=object_id)
            for event_id, object_id in object_ids.items()
        ]
        raw_layer.load_raw_layer(
            make_files_df(spark, {path: csv_bytes(WATER_BREAKS, records)}),
            str(tmp_path),
        )
        loaded_df = read_source(spark, f"raw:{tmp_path}", WATER_BREAKS)
        return dict(loaded_df.select("event_id", "source_object_id").collect())

    first_ids = load_and_get_ids("south/water_breaks.csv", a="1", b="2", c="x")
    second_ids = load_and_get_ids("north/water_breaks.csv", d="2", e="3", f="3")
    assert (
        first_ids.items() <= second_ids.items() and len(set(second_ids.values())) == 6
    )
    assert {
        event_id: object_id
        for event_id, object_id in second_ids.items()
        if object_id > 0
    } == {"a": 1, "b": 2, "e": 3}


def test_delivered_files_are_validated_scanned_and_loaded_consistently(spark):
    input_dir = data_dir("sf0.01")
    contents = {
        row.file_path: bytes(row.file_bytes)
        for row in read_table(spark, input_dir, "export_files").collect()
    }
    columns = {source.name: source.columns for source in SOURCES}
    violations = set()
    records = []
    load_statuses = dict.fromkeys(contents, ("ignored", 0))
    for entry in ingest.source_manifest(spark, input_dir).collect():
        path, table, parsed = (
            entry.file_path,
            entry.source_table,
            parse(contents[entry.file_path]),
        )
        assert (entry.size_bytes, entry.sha256) == (
            len(contents[path]),
            hashlib.sha256(contents[path]).hexdigest(),
        )
        assert (entry.column_count, entry.row_count) == (
            (len(parsed[0]), len(parsed) - 1) if parsed else (None, None)
        )
        file_violations = reference_violations(parsed, columns[table])
        violations |= {(path, *violation) for violation in file_violations}
        if entry.candidates > 1 or file_violations:
            load_statuses[path] = (
                "ambiguous" if entry.candidates > 1 else "rejected",
                0,
            )
            continue
        load_statuses[path] = ("loaded", len(parsed) - 1)
        for row_number, cells in enumerate(parsed[1:], 2):
            records.append(
                (
                    path,
                    row_number,
                    table,
                    [cells[parsed[0].index(name)] for name in columns[table]],
                )
            )

    assert {status for status, _ in load_statuses.values()} == {
        "ignored",
        "ambiguous",
        "rejected",
        "loaded",
    }
    assert sorted(ingest.csv_structure_check(spark, input_dir).collect()) == sorted(
        violations
    )
    assert sorted(ingest.csv_records_scan(spark, input_dir).collect()) == sorted(
        records
    )
    assert (
        collect_load_statuses(ingest.raw_layer_load(spark, input_dir)) == load_statuses
    )


def test_source_table_is_inferred_from_file_name(spark):
    expected_tables = {
        "d/Water_Mains.CSV": "water_mains",
        "d/gis/02-water_breaks.csv": "water_breaks",
        "d/old-water_mains.csv": None,
        "d/water_mains.csv.bak": None,
        "d/water_mains.csv/notes.txt": None,
        "d/water_mains (1).csv": None,
    }
    files_df = deliveries.add_source_table(
        make_files_df(spark, dict.fromkeys(expected_tables, b""))
    )
    assert (
        dict(files_df.select("file_path", "source_table").collect()) == expected_tables
    )


def test_manifest_has_date_range_only_for_valid_break_log(spark):
    reports = [
        report("a", "p", "2021-05-05"),
        report("b", "p", "2003-01-02"),
        report("c", "p", incident_date="?"),
    ]
    valid_csv = csv_bytes(WATER_BREAKS, reports, WATER_BREAKS.columns[::-1])
    files_df = make_files_df(
        spark,
        {"a/water_breaks.csv": valid_csv, "b/water_breaks.csv": valid_csv + b"short\n"},
    )
    manifest_df = deliveries.source_manifest(files_df)
    assert values(
        manifest_df, "row_count", "event_date_min", "event_date_max", by="delivery"
    ) == [
        (3, datetime(2003, 1, 2), datetime(2021, 5, 5)),
        (4, None, None),
    ]


def test_raw_layer_load_is_incremental_and_idempotent(spark, tmp_path):
    drop_dir = tmp_path / "drop folder"
    output_dir = str(tmp_path / "raw")

    def load():
        return collect_load_statuses(
            raw_layer.load_raw_layer(
                deliveries.read_drop_folder(spark, str(drop_dir)), output_dir
            )
        )

    deliver(
        drop_dir,
        "north côte/water_mains.csv",
        csv_bytes(WATER_MAINS, [pipe(" a "), pipe("N/A")]),
    )
    deliver(drop_dir, "south/water_mains.csv", b"asset_id\n1\n")
    deliver(drop_dir, "west/water_mains.csv", b"")
    initial_statuses = {
        "north côte/water_mains.csv": ("loaded", 2),
        "south/water_mains.csv": ("rejected", 0),
        "west/water_mains.csv": ("rejected", 0),
    }
    assert load() == load() == initial_statuses

    deliver(drop_dir, "south/water_mains.csv", csv_bytes(WATER_MAINS, [pipe("c")]))
    deliver(
        drop_dir, "north côte/02-water_mains.csv", csv_bytes(WATER_MAINS, [pipe("d")])
    )
    assert load() == initial_statuses | {
        "south/water_mains.csv": ("loaded", 1),
        "north côte/02-water_mains.csv": ("ambiguous", 0),
    }
    layer = RawLayer(spark, output_dir)
    stored_rows = values(
        layer.table(WATER_MAINS),
        "asset_id",
        "lined",
        by="source_file source_row_number",
    )
    assert stored_rows == [(" a ", ""), ("N/A", ""), ("c", "")]
    assert values(layer.quarantine(), "violation", by="file_path") == [
        "ambiguous",
        "ambiguous",
        "unreadable",
    ]
    object_ids = values(
        read_source(spark, f"raw:{output_dir}", WATER_MAINS), "source_object_id"
    )
    assert len(set(object_ids)) == 3 and max(object_ids) < 0

    deliver(
        drop_dir, "south/water_mains.csv", csv_bytes(WATER_MAINS, [pipe("changed")])
    )
    with pytest.raises(InputError, match="south/water_mains.csv"):
        load()


def test_uncommitted_load_is_not_visible_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    files_df = make_files_df(
        spark, {"a/water_mains.csv": csv_bytes(WATER_MAINS, [pipe("a")])}
    )
    original_write = raw_layer.write_parquet

    def fail_on_commit(df, path):
        if "loaded_files" in path:
            raise InterruptedError
        return original_write(df, path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(raw_layer, "write_parquet", fail_on_commit)
        raw_layer.load_raw_layer(files_df, str(tmp_path))
    assert RawLayer(spark, str(tmp_path)).table(WATER_MAINS).count() == 0
    assert collect_load_statuses(raw_layer.load_raw_layer(files_df, str(tmp_path))) == {
        "a/water_mains.csv": ("loaded", 1)
    }


def test_portal_headers_are_mapped_to_standard_column_names(spark, tmp_path):
    records = [
        {"OBJECTID": "40", "WATMAINID": "07"},
        {"OBJECTID": "9", "Condition Score": "N/A"},
    ]
    (tmp_path / "mains.csv").write_bytes(
        csv_bytes(WATER_MAINS, records, sorted(WATER_MAINS.portal_headers))
    )
    raw_df = read_source(spark, str(tmp_path / "mains.csv"), WATER_MAINS)
    columns = ("source_object_id", "source_row_number", "asset_id", "condition_score")
    assert values(raw_df, *columns) == [(9, 3, "", "N/A"), (40, 2, "07", "")]


def test_regional_dataset_combines_districts_and_tracks_issue_lineage(spark, tmp_path):
    def make_csv_with_same_id(source, *records):
        return csv_bytes(
            source, [record | {"source_object_id": "1"} for record in records]
        )

    contents = {
        "east/water_mains.csv": make_csv_with_same_id(
            WATER_MAINS, pipe("p"), pipe("twice")
        ),
        "west/water_mains.csv": make_csv_with_same_id(WATER_MAINS, pipe("twice")),
        "west/water_breaks.csv": make_csv_with_same_id(
            WATER_BREAKS, report("a", "p"), report("b", "p", incident_date="x\ny")
        ),
        "east/water_breaks.csv": make_csv_with_same_id(WATER_BREAKS),
        "north/water_mains.csv": b"asset_id\np\n",
    }
    file_stats_df = build_regional_dataset(
        make_files_df(spark, contents), str(tmp_path)
    )
    columns = (
        "row_count",
        "usable_records",
        "issue_rows",
        "first_error_row",
        "feature_rows",
        "feature_positives",
    )
    expected = [
        (0, 0, 0, None, 0, 0),
        (2, 1, 1, 3, 11, 1),
        (2, 1, 2, 3, 0, 0),
        (1, 0, 1, 2, 0, 0),
    ]
    assert values(file_stats_df, *columns, by="source_file") == expected
    issue = (
        Results.open(spark, f"{tmp_path}/dataset")
        .table("issues")
        .filter("issue_code = 'date_parse_failed'")
        .first()
    )
    entry = (
        spark.read.json(f"{tmp_path}/sources.json")
        .filter(f"source_file = '{issue.source_file}'")
        .first()
    )
    content = contents[issue.source_file]
    assert entry.sha256 == hashlib.sha256(content).hexdigest()
    assert (
        parse(content)[issue.source_row_number - 1][entry.header.index(issue.field)]
        == issue.raw_value
        == "x\ny"
    )
    assert (
        Results.open(spark, str(tmp_path)).table("kept_out").first().file_path
        == "north/water_mains.csv"
    )


def test_read_source_rejects_extra_or_missing_columns(spark, tmp_path):
    (tmp_path / "mains.csv").write_bytes(
        csv_bytes(WATER_MAINS, [], [*WATER_MAINS.columns, "colour"])
    )
    read_table(spark, data_dir("sf0.001"), "water_mains").drop(
        "material"
    ).write.parquet(str(tmp_path / "mains"))
    for name, expected_error in (("mains.csv", "colour"), ("mains", "material")):
        with pytest.raises(InputError, match=expected_error):
            read_source(spark, str(tmp_path / name), WATER_MAINS)


def test_csv_export_round_trips_arbitrary_text(spark, tmp_path):
    rng = random.Random(5)
    tokens = [
        "a",
        "é😀",
        ",",
        '"',
        "\\",
        "\n",
        "\r\n",
        "\r",
        " ",
        "#",
        "N/A",
        "null",
        "\0",
        "'",
    ]
    texts = [
        None,
        "x" * 100_000,
        *("".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(3_000)),
    ]
    timestamp = datetime(2021, 3, 14, 2, 30)
    schema = "first string, id int, last string, at timestamp_ntz"
    df = literal_table(
        spark, [(text, i, text, timestamp) for i, text in enumerate(texts)], schema
    )
    write_csv(df, str(tmp_path))
    assert_same_rows(read_csv(spark, str(tmp_path), schema), df)
    written_records = [
        record
        for path in tmp_path.glob("*.csv")
        for record in parse(path.read_bytes())[1:]
    ]
    assert sorted(written_records, key=lambda record: int(record[1])) == [
        [text or "", str(i), text or "", "2021-03-14T02:30:00"]
        for i, text in enumerate(texts)
    ]


def test_json_writers_reject_non_finite_numbers(spark, tmp_path):
    path = str(tmp_path / "report.json")
    write_json(spark, path, {"zone": "CÔTE", "rate": 0.5})
    with pytest.raises(ValueError):
        write_json(spark, path, {"rate": float("nan")})
    assert read_json(spark, path) == {"zone": "CÔTE", "rate": 0.5}
    with pytest.raises(Exception, match="not a finite number"):
        write_json_lines(
            spark.sql("SELECT double('NaN') AS rate"), str(tmp_path / "lines")
        )
