"""Reading and writing sheets and files. The damaged files are made up for the tests."""

import json
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext

from rowguard.plans.inbox import (
    export_workbooks,
    quarantine_rejects,
    read_sheets_and_report_rejects,
)
from rowguard.schemas import sheet_header
from rowguard.sources.csv_sheet import MalformedSheetError, read_csv, write_csv
from rowguard.sources.files import DEFAULT_DELIVERY_DATE, read_folder, write_folder
from rowguard.sources.filesystem import HadoopDirectory
from rowguard.sources.sheets import read_sheets, route_files
from rowguard.sources.workbook import read_workbook
from tests.support.builders import (
    HEADER,
    SALES,
    build_csv_sheet,
    inbox,
    workbook,
    build_workbook_from_xml,
)
from tests.support.compare import assert_rows

RULE = (*SALES, " añ@x ", "country", "IN ('a,b',\n'\"q\" \\')", None, None)


@pytest.mark.parametrize(
    "content, records",
    [
        (b"", []),
        (b"\xef\xbb\xbf\r\n\na,b\r\n\r\n", [["a", "b"]]),
        (b',"", \n""\n', [[None, None, " "], [None]]),
        (
            b'"a\r\n\nb","say ""x""",c\\,5" wide',
            [["a\r\n\nb", 'say "x"', "c\\", '5" wide']],
        ),
        (b"a\rb,\x00\xe2\x80\xa8\n", [["a\rb", "\x00\u2028"]]),
    ],
)
def test_csv_format(content, records):
    assert read_csv(content) == records


@pytest.mark.parametrize("content", [b"a\xf1o", b'a,"b', b'a,"b""\n'])
def test_malformed_csv_is_rejected(content):
    with pytest.raises(MalformedSheetError):
        read_csv(content)


def test_read_csv_supports_large_cells():
    assert read_csv(b"x" * 1_000_000) == [["x" * 1_000_000]]


@given(
    st.lists(
        st.lists(
            st.none() | st.text(min_size=1) | st.text('",\r\n\\ ', min_size=1),
            min_size=8,
            max_size=8,
        )
    )
)
def test_csv_round_trip(records):
    assert read_csv(write_csv([HEADER, *records])) == [HEADER, *records]


def test_workbook_and_csv_parse_to_same_records():
    assert read_workbook(workbook(RULE, (), RULE), 8) == read_csv(
        build_csv_sheet(RULE, RULE)
    )


def test_workbook_cell_types():
    rows_xml = (
        '<row><c r="B1" s="3"/></row>'
        '<row><c><v>1.50</v></c><c t="b"><v>1</v></c><c r="D2" t="str"><f>A1</f><v>sum</v></c><c t="s"><v>0</v></c>'
        '<c r="AA2" t="inlineStr"><is><t></t></is></c></row>'
    )
    shared_strings_xml = "<si><r><rPr><b/></rPr><t>a_x000D_</t></r><r><t>_x005F_x000D_</t></r><rPh><t>guide</t></rPh></si>"
    assert read_workbook(build_workbook_from_xml(rows_xml, shared_strings_xml), 5) == [
        ["1.50", "1", None, "sum", "a\r_x000D_"]
    ]


@pytest.mark.parametrize(
    "content",
    [
        b"",
        workbook(RULE)[:-40],
        workbook((*RULE, "ninth")),
        build_workbook_from_xml("<row>"),
        build_workbook_from_xml('<row><c t="s"><v>7</v></c></row>'),
    ],
    ids=["empty", "cut off", "too wide", "broken XML", "missing string"],
)
def test_malformed_workbook_is_rejected(content):
    with pytest.raises(MalformedSheetError):
        read_workbook(content, 8)


def test_routes_files_by_extension(spark):
    routes = [
        ("a/r.CSV", ".csv", "load", "a/r.CSV"),
        ("a.xlsx/R.xlsx.XLSX", ".xlsx", "convert", "a.xlsx/R.xlsx.csv"),
        (".r.xls", ".xls", "convert", ".r.csv"),
        ("a/..csv", "", "reject", None),
        ("a.csv/r", "", "reject", None),
        ("r.", ".", "reject", None),
        ("r.csv\n", ".csv\n", "reject", None),
    ]
    assert_rows(route_files(inbox(spark, {route[0]: b"" for route in routes})), routes)


def test_sheet_must_match_expected_pair_count(spark):
    files_df = inbox(
        spark,
        {
            "two.csv": build_csv_sheet(RULE),
            "three.csv": build_csv_sheet(RULE, header=sheet_header(3)),
        },
    )
    for n_pairs, accepted_path in ((2, "two.csv"), (3, "three.csv")):
        assert_rows(
            read_sheets(files_df, n_pairs).rules.select("file_path"), [(accepted_path,)]
        )


def test_read_folder_returns_relative_paths_and_delivery_dates(spark, tmp_path):
    folder = tmp_path / "1999-01-01" / "in box"
    (folder / "2025-04-02").mkdir(parents=True)
    (folder / "2025-04-02" / "año 100%20.csv").write_bytes(b"x")
    (folder / "stray.csv").write_bytes(b"y")
    files_df = read_folder(spark, str(folder)).drop("modified_at")
    assert_rows(
        files_df,
        [
            ("2025-04-02/año 100%20.csv", date(2025, 4, 2), b"x"),
            ("stray.csv", DEFAULT_DELIVERY_DATE, b"y"),
        ],
    )


def test_read_folder_returns_hidden_and_empty_files_once(spark, tmp_path):
    files = {
        "_a.csv": b"a",
        ".b/c.csv": b"c",
        "_k=v.csv": b"k",
        "_metadata": b"m",
        "d.xlsx": b"",
        "e.csv": b"e",
    }
    (tmp_path / "in [1]" / ".b").mkdir(parents=True)
    for name, content in files.items():
        (tmp_path / "in [1]" / name).write_bytes(content)
    files_df = read_folder(spark, str(tmp_path / "in [1]"))
    assert_rows(files_df.select("file_path", "content"), files.items())
    assert_rows(
        write_folder(files_df, str(tmp_path / "copy")).select("file_path", "content"),
        files.items(),
    )


@pytest.mark.parametrize("hadoop_only", [False, True])
def test_hidden_files_are_not_loaded_during_listing(
    spark, tmp_path, monkeypatch, hadoop_only
):
    monkeypatch.delattr(HadoopDirectory, "_read")
    files = {"año 100%20.csv": b"a", "b/_c.gz": b"c", "_d.csv": b"d", "e.csv": b""}
    folder = tmp_path / "_in [ñ]"
    (folder / "b").mkdir(parents=True)
    for name, content in files.items():
        (folder / name).write_bytes(content)
    if hadoop_only:
        spark.sparkContext._jsc.hadoopConfiguration().set(
            "fs.viewfs.mounttable.sheets.link./in", tmp_path.as_uri()
        )
        folder = f"viewfs://sheets/in/{folder.name}"
    assert_rows(
        read_folder(spark, str(folder)).select("file_path", "content"), files.items()
    )
    assert_rows(
        read_folder(spark, f"{folder}/_d.csv").select("file_path", "content"),
        [("_d.csv", b"d")],
    )


def test_write_folder_prevents_path_traversal(spark, tmp_path):
    names = [
        "../up.csv",
        "/root.csv",
        "a//b",
        "_x/.y",
        "c:d+e%41 [f]*.gz",
        "g._COPYING_",
        "k=v/ñ",
    ]
    files = {name: name.encode() for name in names}
    assert_rows(
        write_folder(inbox(spark, files), str(tmp_path / "o ut")).select(
            "file_path", "content"
        ),
        files.items(),
    )
    assert [path.name for path in tmp_path.iterdir()] == ["o ut"]


def test_task_failure_after_writing_files_is_retryable(spark, tmp_path, setting):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")

    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    files = {f"{i}.csv": build_csv_sheet(*[RULE] * 2000) for i in range(40)}
    files_df = inbox(spark, files).coalesce(2)
    written_df = write_folder(
        files_df.mapInArrow(fail_first_attempt, files_df.schema), f"{tmp_path}/out"
    )
    assert_rows(written_df.select("file_path", "content"), files.items())


def test_export_fails_if_output_folder_exists(spark, tmp_path):
    with pytest.raises(FileExistsError):
        export_workbooks(inbox(spark, {"r.XLSX": workbook(RULE)}), str(tmp_path))


def test_export_writes_one_sheet_per_workbook(spark, tmp_path):
    export_workbooks(
        inbox(spark, {"r.xlsx": workbook(RULE), "r.XLSX": workbook(), "x.xlsx": b""}),
        f"{tmp_path}/out",
    )
    assert {path.name: path.read_bytes() for path in (tmp_path / "out").iterdir()} == {
        "r.xlsx.csv": build_csv_sheet(RULE, newline="\r\n"),
        "r.XLSX.csv": build_csv_sheet(newline="\r\n"),
    }


def read_reported_reasons(folder):
    records = (
        json.loads(line)
        for path in folder.glob("*.json")
        for line in path.read_text().splitlines()
    )
    return {record["file_path"]: record["reason"] for record in records}


def test_rejected_files_are_reported_and_quarantined(spark, tmp_path):
    invalid_files = {
        "ragged.csv": build_csv_sheet(RULE) + b"a,b\n",
        "old.xls": b"x",
        "notes": b"",
    }
    files_df = inbox(spark, invalid_files | {"good.csv": build_csv_sheet(RULE)})
    quarantine_rejects(files_df, str(tmp_path))
    assert {
        path.name: path.read_bytes() for path in (tmp_path / "files").iterdir()
    } == invalid_files
    assert (
        read_reported_reasons(tmp_path / "reasons")["ragged.csv"]
        == "record 3 has 2 cells instead of 8"
    )
    assert (
        read_sheets_and_report_rejects(files_df, f"{tmp_path}/report").rules.count()
        == 1
    )
    assert read_reported_reasons(tmp_path / "report").keys() == invalid_files.keys()


def test_many_small_workbooks_are_read_by_few_tasks_without_a_shuffle(
    spark, tmp_path, setting
):
    setting("spark.sql.files.maxPartitionBytes", "16m")
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    valid_files = {
        f"{i}.xlsx": workbook(RULE, RULE) for i in range(50 * sc.defaultParallelism)
    }
    invalid_files = {"empty.xlsx": b"", "cut.xlsx": workbook(RULE)[:100]}
    files_df = write_folder(
        inbox(spark, valid_files | invalid_files | {"header.xlsx": workbook()}),
        f"{tmp_path}/inbox",
    )
    sc.setLocalProperty("spark.jobGroup.id", "small workbooks")
    try:
        sheets = read_sheets_and_report_rejects(files_df, f"{tmp_path}/report")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert_rows(
        sheets.rules.drop("delivery"),
        [(name, row_no, *RULE) for name in valid_files for row_no in (1, 2)],
    )
    assert read_reported_reasons(tmp_path / "report").keys() == invalid_files.keys()
    stages = [
        list(tracker.getJobInfo(job).stageIds)
        for job in tracker.getJobIdsForGroup("small workbooks")
    ]
    assert set(map(len, stages)) == {1}
    assert all(
        tracker.getStageInfo(stage).numTasks <= 2 * sc.defaultParallelism
        for (stage,) in stages
    )
