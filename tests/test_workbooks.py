from datetime import date

from hubspread.jobs.inventory import inventory_workbook_ingest
from hubspread.plans.studies.facilities import (
    facility_next_report,
    facility_reports,
    facility_storage_vs_normal,
)
from hubspread.sources.workbooks import (
    select_valid_rows,
    parse_inventories,
    read_workbook_files,
)
from tests.builders import (
    parse_date,
    read_published_table,
    collect_sorted_rows,
    serial,
    tables,
    make_workbook,
    make_workbook_from_xml,
)

DAY = parse_date("2021-03-05")
HEADER = ("Date", "Inventory")


def make_workbook_source(spark, *workbooks: bytes | None):
    return tables(
        spark,
        inventory_workbooks=[
            (workbook_id, "same.xlsx", content)
            for workbook_id, content in enumerate(workbooks)
        ],
    )


def test_parses_only_numeric_cells_under_leftmost_exact_headers(spark):
    sheet_rows = [
        ("date", "Inventory", "Date ", "Date", "Date", "Inventory"),
        (1, 5.5, 1, serial(DAY) + 0.99, 1, 1),
        (),
        (1, "n/a", 1, serial(DAY)),
        (1, None, 1, serial(DAY)),
        (1, True, 1, serial(DAY)),
        (1, "7", 1, 2),
        (1, 8, 1, serial(date.max)),
        *[
            (1, 9, 1, invalid_date)
            for invalid_date in (
                None,
                "2021-03-05",
                True,
                1.99,
                -4,
                serial(date.max) + 1,
                1e300,
            )
        ],
    ]
    expected = [(2, DAY, 5.5), (4, DAY, None), (5, DAY, None), (6, DAY, None)]
    expected += [(7, parse_date("1900-01-01"), None), (8, date.max, 8.0)]
    reports_df = facility_reports(
        spark,
        make_workbook_source(
            spark,
            make_workbook(sheet_rows),
            make_workbook(sheet_rows, inline_strings=True),
        ),
    )
    assert collect_sorted_rows(reports_df.drop("file_name")) == [
        (workbook_id, *row) for workbook_id in (0, 1) for row in expected
    ]


def test_parses_rich_text_formulas_and_cells_without_references(spark):
    shared_strings_xml = (
        "<si><r><t>Da</t></r><r><t>te</t></r><rPh><t>hint</t></rPh></si>"
    )
    sheet_xml = (
        '<row><c r="Z1" t="s"><v>0</v></c><c t="str"><f>B9</f><v>Inventory</v></c></row>'
        f'<row><c r="Z2"><v>{serial(DAY)}</v></c><c r="AA2" t="n"><f>1+2</f><v>3E0</v></c></row>'
        f'<row r="9"><c r="Z9"><v>{serial(DAY)}</v></c><c t="e"><v>#N/A</v></c></row>'
    )
    reports_df = facility_reports(
        spark,
        make_workbook_source(
            spark, make_workbook_from_xml(sheet_xml, shared_strings_xml)
        ),
    )
    assert collect_sorted_rows(reports_df, "sheet_row", "report_date", "inventory") == [
        (2, DAY, 3.0),
        (9, DAY, None),
    ]


def test_ingest_rejects_invalid_workbooks_and_excludes_their_rows(spark, tmp_path):
    valid_workbook = make_workbook([HEADER, (serial(DAY), 1)])
    # Intentionally corrupt inputs: a truncated archive, and a sheet with malformed XML after a valid row.
    truncated_workbook = valid_workbook[: len(valid_workbook) // 2]
    malformed_workbook = make_workbook_from_xml(
        '<row><c t="s"><v>0</v></c><c t="s"><v>1</v></c></row><row><c><v>44000</v></c></row><row>',
        "<si><t>Date</t></si><si><t>Inventory</t></si>",
    )
    workbooks = [
        valid_workbook,
        None,
        truncated_workbook,
        malformed_workbook,
        make_workbook([("Date",)]),
        make_workbook([(), HEADER]),
        make_workbook([HEADER]),
    ]
    for _ in range(2):
        ingested_df = inventory_workbook_ingest(
            spark, make_workbook_source(spark, *workbooks), str(tmp_path)
        )
    assert collect_sorted_rows(ingested_df) == [(0, 2, DAY, 1.0)]
    rejected_rows = collect_sorted_rows(
        read_published_table(spark, tmp_path, "rejected_workbooks"),
        "workbook_id",
        "reason",
    )
    assert [
        (workbook_id, reason.split(":")[0]) for workbook_id, reason in rejected_rows
    ] == [
        (1, "no content"),
        (2, "unreadable"),
        (3, "unreadable"),
        (4, "missing header"),
        (5, "missing header"),
    ]


def test_reads_workbooks_from_directory_recursively(spark, tmp_path):
    (tmp_path / "east").mkdir()
    (tmp_path / "east" / "salt.xlsx").write_bytes(
        make_workbook([HEADER, (serial(DAY), 4)])
    )
    (tmp_path / "notes.txt").write_text("not a workbook")
    [row] = select_valid_rows(
        parse_inventories(read_workbook_files(spark, str(tmp_path)))
    ).collect()
    assert row.file_name.endswith("east/salt.xlsx")
    assert (row.report_date, row.inventory) == (DAY, 4.0)


def test_facility_storage_normal_weights_days_then_years_equally(spark):
    prior_january_rows = [
        (serial(date(year, 1, 8)), 10 * (year - 2015)) for year in range(2016, 2020)
    ]
    latest_january_rows = [
        (serial(parse_date("2020-01-03")), 20),
        (serial(parse_date("2020-01-03")), 60),
        (serial(parse_date("2020-01-10")), 110),
    ]
    workbooks = make_workbook(
        [HEADER, *prior_january_rows, *latest_january_rows, (serial(DAY), None)]
    ), make_workbook([HEADER, *latest_january_rows])
    monthly_rows = collect_sorted_rows(
        facility_storage_vs_normal(spark, make_workbook_source(spark, *workbooks))
    )
    assert monthly_rows[3:] == [
        (0, parse_date("2019-01-31"), 40.0, None, None),
        (0, parse_date("2020-01-31"), 75.0, 35.0, 40.0),
        (1, parse_date("2020-01-31"), 75.0, None, None),
    ]


def test_backward_fills_missing_days_from_next_report(spark):
    workbook = make_workbook(
        [HEADER, (serial(DAY), 4), (serial(DAY) + 2, 9), (serial(DAY) + 5, None)]
    )
    daily_rows = collect_sorted_rows(
        facility_next_report(spark, make_workbook_source(spark, workbook)),
        "day",
        "inventory",
        "next_inventory",
    )
    assert daily_rows == [
        (DAY, 4.0, 4.0),
        (parse_date("2021-03-06"), None, 9.0),
        (parse_date("2021-03-07"), 9.0, 9.0),
    ]
