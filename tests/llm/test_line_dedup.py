from tallybook.llm.line_dedup import drop_frequent_lines
from tests.llm.support import documents, random_text
from tests.support import to_multiset, get_physical_plan

BOILERPLATE_LINE = "Évery right in this page is kept by Acme."
SHORT_LINE = "x" * 39


def test_keeps_frequent_lines_only_in_last_document(spark):
    rare_line = "y" * 40
    rows = [
        (1, f"own\n{BOILERPLATE_LINE}\n{SHORT_LINE}\n{rare_line}\n"),
        (
            2,
            f" \t{BOILERPLATE_LINE.replace('Acme', 'ACME')}\r\n{SHORT_LINE}\n{rare_line}\n{BOILERPLATE_LINE}",
        ),
        (3, f"{BOILERPLATE_LINE}\n{SHORT_LINE}\n{rare_line}"),
        (3, f"{rare_line}\n{BOILERPLATE_LINE}"),
        (4, f"{SHORT_LINE}\n{BOILERPLATE_LINE}"),
        (4, f"{SHORT_LINE}\n{BOILERPLATE_LINE}"),
        (5, f"{BOILERPLATE_LINE}\n{SHORT_LINE}\n{rare_line}\n{BOILERPLATE_LINE}"),
        (6, BOILERPLATE_LINE.lower()),
        (None, f"{BOILERPLATE_LINE}\n{rare_line}"),
        (7, None),
        (8, ""),
    ]
    docs_df = documents(spark, rows, clashing=True)
    result_df = drop_frequent_lines(docs_df)
    assert result_df.columns == [*docs_df.columns, "n_lines", "n_dropped"]
    assert to_multiset(
        result_df.select("doc_id", "text", "n_lines", "n_dropped")
    ) == to_multiset(
        [
            (1, f"own\n{SHORT_LINE}\n{rare_line}\n", 5, 1),
            (2, f"{SHORT_LINE}\n{rare_line}", 4, 2),
            (3, f"{SHORT_LINE}\n{rare_line}", 3, 1),
            (3, rare_line, 2, 1),
            (4, SHORT_LINE, 2, 1),
            (4, SHORT_LINE, 2, 1),
            (5, rows[6][1], 4, 0),
            (6, BOILERPLATE_LINE.lower(), 1, 0),
            (None, rare_line, 2, 1),
            (7, None, 1, 0),
            (8, "", 1, 0),
        ]
    )
    assert "Python" not in get_physical_plan(result_df)


def test_handles_line_in_every_document_and_very_long_document(spark):
    rows = [
        (doc_id, f"{random_text(doc_id, 3)}\n{BOILERPLATE_LINE}")
        for doc_id in range(1, 600)
    ] + [(0, f"{BOILERPLATE_LINE}\nown\n" * 50_000)]
    expected = [(doc_id, random_text(doc_id, 3)) for doc_id in range(1, 599)] + [
        rows[-2],
        (0, "own\n" * 50_000),
    ]
    assert to_multiset(
        drop_frequent_lines(documents(spark, rows)).select("doc_id", "text")
    ) == to_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_frequent_lines(documents(spark, [])).collect() == []
