import json
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal

import pytest

from cratehouse.plans import intake
from cratehouse.session import changed_settings
from cratehouse.sources.store import Draft, open_store, open_tables
from tests import one_at_a_time as expected
from tests.markets import make_inbox, make_posted_line, posted_order, make_clean_market
from tests.one_at_a_time import normalize_numeric_comments
from tests.support import as_tuples, assert_same_rows, read_rows, collect_tuples


@pytest.fixture(params=["sample", "messy"])
def source(request, sample_data, messy):
    if request.param == "sample":
        return str(sample_data / "sf0.01")
    request.getfixturevalue("scattered")
    return messy


@pytest.fixture
def requests(source):
    rows = expected.read_deduplicated_feed(source, "order_inbox", "doc_id")
    return [{**row, "doc": expected.parse(row["body"])} for row in rows]


def test_validation_matches_reference(spark, source, requests):
    results = [
        (row["doc_id"], *expected.validate_document(row["doc"])) for row in requests
    ]
    assert len({result[1] for result in results}) == 4
    assert_same_rows(
        collect_tuples(intake.order_doc_validation(spark, source)), results
    )


def test_headers_match_reference_in_any_time_zone(spark, source, requests):
    headers = [
        (
            row["doc_id"],
            *expected.parse_header_row(row["doc"], row["received_at"]).values(),
        )
        for row in requests
        if expected.extract_line_objects(row["doc"])
    ]
    with changed_settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        assert_same_rows(
            collect_tuples(intake.order_doc_headers(spark, source)), headers
        )


def test_lines_match_reference(spark, source, requests):
    lines = [
        (
            row["doc_id"],
            index,
            expected.fit("ord_id", row["doc"].get("ord_id")),
            *line.values(),
        )
        for row in requests
        for index, line in enumerate(expected.parse_line_rows(row["doc"])[0])
    ]
    actual = collect_tuples(intake.order_doc_lines(spark, source))
    assert_same_rows(
        normalize_numeric_comments(actual), normalize_numeric_comments(lines)
    )


def test_id_conflicts_match_reference(spark, source, requests):
    stored = expected.known_ids(source)["ord_id"]
    bodies_by_order = defaultdict(dict)
    for row in requests:
        ord_id = expected.fit("ord_id", (row["doc"] or {}).get("ord_id"))
        bodies_by_order[ord_id][row["doc_id"]] = row["body"]
    conflicts = [
        (
            ord_id,
            len(bodies),
            len(set(bodies.values())),
            min(bodies),
            max(bodies),
            ord_id in stored,
        )
        for ord_id, bodies in bodies_by_order.items()
        if ord_id is not None and (len(bodies) > 1 or ord_id in stored)
    ]
    assert_same_rows(
        collect_tuples(intake.order_id_conflicts(spark, source)), conflicts
    )


def test_ingest_matches_reference_and_is_idempotent(spark, source, tmp_path):
    results, headers, lines = expected.ingest(source)
    assert len(Counter(result[1] for result in results)) == 4
    for _ in range(2):
        assert_same_rows(
            collect_tuples(intake.order_ingest(spark, source, str(tmp_path))), results
        )
        tables = open_tables(spark, str(tmp_path))
        for name, new_rows in {"ord_hdr": headers, "ord_dtl": lines}.items():
            expected_rows = as_tuples(name, read_rows(source, name) + new_rows)
            assert normalize_numeric_comments(
                collect_tuples(tables[name])
            ) == normalize_numeric_comments(expected_rows)
    quarantined = tables["order_inbox_quarantine"].filter("reason IS NOT NULL")
    rejected = [result[:2] for result in results if result[1] != "accepted"]
    assert collect_tuples(quarantined, "doc_id status") == rejected


def order_with_line(ord_id: int, **overrides) -> str:
    return posted_order(ord_id, lines=[make_posted_line(**overrides)])


def order_with_line_numbers(ord_id: int, *line_numbers: int | None) -> str:
    return posted_order(
        ord_id, lines=[make_posted_line(seq=seq) for seq in line_numbers]
    )


# (request body, expected status, expected total or rejection reason), in arrival order. The
# malformed bodies are synthetic.
CASES = [
    (posted_order(10), "accepted", "199.80"),
    (posted_order(10), "conflict", "ord_id is taken"),
    (posted_order("10.0", usr_id=404), "conflict", "ord_id is taken"),
    (order_with_line(1, prd_id=404), "conflict", "ord_id is taken"),
    (order_with_line(11, prd_id=404), "error", "unknown prd_id"),
    (posted_order(11, total_amount=0), "accepted", "0.00"),
    (posted_order(0, total_amount="1.005"), "accepted", "1.01"),
    (order_with_line(12, qty=1, unit_price=1.005), "accepted", "1.00"),
    (order_with_line(13, qty=-1, unit_price=0.125), "accepted", "-0.12"),
    (order_with_line(14, qty="3"), "accepted", "299.70"),
    (order_with_line(17, qty=2e-7, unit_price=5e7), "accepted", "10.00"),
    (
        posted_order(18, total_amount="?").replace('"?"', "1.00499999999999999"),
        "accepted",
        "1.00",
    ),
    (order_with_line_numbers(15, None, 5, None, 2, None), "accepted", "999.00"),
    ('{"ord_id": 1, ' + posted_order(16)[1:], "accepted", "199.80"),
    (posted_order(2**63 - 1), "accepted", "199.80"),
    (posted_order(2**63), "error", "ord_id does not fit"),
    (posted_order(20.5), "error", "ord_id does not fit"),
    (posted_order("20.00000000000000000001"), "error", "ord_id does not fit"),
    ('{"lines": 7, ' + posted_order(19)[1:], "accepted", "199.80"),
    (posted_order(20, usr_id=404), "error", "unknown usr_id"),
    (posted_order(20, order_date="2026-02-30"), "error", "order_date does not fit"),
    (order_with_line(20, qty=1e7), "error", "total_amount does not fit"),
    (order_with_line(20, qty="1e999999999999"), "error", "qty does not fit"),
    (order_with_line(20, qty="๕"), "error", "qty does not fit"),
    (order_with_line(20, qty=True), "error", "qty does not fit"),
    (order_with_line(20, discount=999.995), "error", "discount does not fit"),
    (order_with_line(20, comment_text="é" * 128), "error", "comment_text does not fit"),
    (order_with_line_numbers(20, None, 1), "error", "repeated seq"),
    (order_with_line_numbers(20, 2**63 - 1, None), "error", "seq does not fit"),
    (
        order_with_line(1, prd_id="0.0"),
        "invalid",
        "line lacks prd_id, qty, unit_price or shp_stat_id",
    ),
    (
        posted_order(lines=[]),
        "invalid",
        "header lacks ord_id, usr_id, pay_stat_id or lines",
    ),
    (
        posted_order().upper(),
        "invalid",
        "header lacks ord_id, usr_id, pay_stat_id or lines",
    ),
    (posted_order() + ',{"seal":"1"}]}', "invalid", "body is not one JSON object"),
    (posted_order().replace('"', "'"), "invalid", "body is not one JSON object"),
    (posted_order().replace("}]", ",}]"), "invalid", "body is not one JSON object"),
    (order_with_line(20, qty=float("nan")), "invalid", "body is not one JSON object"),
    ('{"a":' + "[" * 100_000, "invalid", "body is not one JSON object"),
    (None, "invalid", "body is not one JSON object"),
]


def test_ingest_returns_expected_result_for_each_request_type(spark, export, tmp_path):
    source = export(
        **make_clean_market(order_inbox=make_inbox(*(body for body, _, _ in CASES)))
    )
    results = intake.order_ingest(spark, source, str(tmp_path))
    tables = open_tables(spark, str(tmp_path))

    reasons = dict(collect_tuples(tables["order_inbox_quarantine"], "doc_id reason"))
    actual = [
        (status, reasons.get(doc_id, str(total)))
        for doc_id, status, total in collect_tuples(
            results, "doc_id status total_amount"
        )
    ]
    assert actual == [case[1:] for case in CASES]
    rejections = intake.order_refusal_reasons(spark, str(tmp_path))
    expected_counts = Counter(case[1:] for case in CASES if case[1] != "accepted")
    assert {row[:2]: row.requests for row in rejections.collect()} == expected_counts
    resolved = rejections.filter("later_accepted > 0")
    assert collect_tuples(resolved, "reason later_accepted first_doc_id") == [
        ("unknown prd_id", 1, 5)
    ]
    numbered_lines = collect_tuples(
        tables["ord_dtl"].filter("ord_id = 15"), "seq discount"
    )
    assert numbered_lines == [(seq, Decimal(0)) for seq in (1, 2, 5, 6, 7)]
    undated_order = tables["ord_hdr"].filter("ord_id = 10").first()
    assert (
        undated_order.order_date == datetime(2026, 7, 1, 9) < undated_order.created_at
    )


def test_json_with_duplicate_key_and_mistyped_field_is_well_formed(spark, export):
    line_json = json.dumps(make_posted_line())
    bad_lines = [
        [7],
        [make_posted_line(), line_json],
        f"[{line_json}]",
        make_posted_line(),
        [[make_posted_line()], None],
    ]
    bodies = [
        '{"x":1,"x":"\\"[",' + posted_order(lines=lines)[1:] for lines in bad_lines
    ]
    source = export(order_inbox=make_inbox(*bodies, bodies[0][:-1], f"[{bodies[0]}]"))
    assert collect_tuples(intake.order_doc_validation(spark, source)) == [
        (1, "bad_line", 0, 1),
        (2, "bad_line", 1, 2),
        (3, "bad_header", None, None),
        (4, "bad_header", None, None),
        (5, "bad_line", 0, 2),
        (6, "malformed", None, None),
        (7, "malformed", None, None),
    ]


def test_incremental_ingest_continues_from_stored_orders(spark, export, tmp_path):
    source = export(**make_clean_market())
    output = str(tmp_path)
    first, duplicate, new = make_inbox(
        posted_order(10), posted_order(10), posted_order(11)
    )
    intake.order_ingest(spark, source, output, inbox=export(order_inbox=[first]))
    next_inbox = export(order_inbox=[new, first, duplicate])
    results = intake.order_ingest(spark, source, output, inbox=next_inbox)
    assert collect_tuples(results, "doc_id status") == [
        (1, "accepted"),
        (2, "conflict"),
        (3, "accepted"),
    ]
    assert collect_tuples(open_tables(spark, output)["ord_hdr"], "ord_id") == [
        (1,),
        (2,),
        (10,),
        (11,),
    ]


def test_failed_line_write_does_not_commit_header(spark, export, tmp_path, monkeypatch):
    source = export(**make_clean_market(order_inbox=make_inbox(posted_order())))
    original_append = Draft.append

    def fail_on_lines(draft, name, df):
        if name == "ord_dtl":
            raise OSError("storage is gone")
        return original_append(draft, name, df)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Draft, "append", fail_on_lines)
        intake.order_ingest(spark, source, str(tmp_path))
    assert open_store(spark, str(tmp_path)).version == 0

    assert collect_tuples(
        intake.order_ingest(spark, source, str(tmp_path)), "status"
    ) == [("accepted",)]
    tables = open_tables(spark, str(tmp_path))
    assert [
        tables[name].filter("ord_id = 123").count() for name in ("ord_hdr", "ord_dtl")
    ] == [1, 1]


def test_line_append_matches_reference_and_is_idempotent(spark, source, tmp_path):
    results, lines = expected.append_lines(source)
    assert len({result[1] for result in results}) == 5
    for _ in range(2):
        assert_same_rows(
            collect_tuples(intake.order_line_append(spark, source, str(tmp_path))),
            results,
        )
    tables = open_tables(spark, str(tmp_path))
    assert collect_tuples(tables["ord_dtl"]) == as_tuples(
        "ord_dtl", read_rows(source, "ord_dtl") + lines
    )
    rejected = [result[:2] for result in results if result[1] != "appended"]
    assert (
        collect_tuples(tables["ord_dtl_entry_quarantine"], "entry_id status")
        == rejected
    )


def test_campaign_product_load_is_idempotent(spark, messy, tmp_path):
    first_run = collect_tuples(
        intake.campaign_product_load(spark, messy, str(tmp_path))
    )
    rerun = intake.campaign_product_load(spark, messy, str(tmp_path))
    assert collect_tuples(rerun) == first_run

    received_at = {
        row["entry_id"]: row["received_at"] for row in read_rows(messy, "cmp_prd_entry")
    }
    added = [
        row.asDict()
        | dict.fromkeys(["created_at", "updated_at"], received_at[row.entry_id])
        for row in rerun.filter("status = 'added'").collect()
    ]
    stored = open_tables(spark, str(tmp_path))["cmp_prd"]
    assert added and collect_tuples(stored) == as_tuples(
        "cmp_prd", read_rows(messy, "cmp_prd") + added
    )
