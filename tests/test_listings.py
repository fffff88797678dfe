"""Test listing page parsing. All pages, including the malformed ones, are synthetic."""

from __future__ import annotations

from html.parser import HTMLParser

from hypothesis import given
from hypothesis import strategies as st

from minutebars.market import LISTING_TABLE_CLASS
from minutebars.operators import listings
from minutebars.sources.landed import read_table
from tests.builders import make_df, make_listing_page, collect_sorted_tuples

TABLE_START_TAG = f'<table class="{LISTING_TABLE_CLASS}">'
DECOY_PAGE = make_listing_page([("Decoy", "NOP")])
REAL_PAGE = make_listing_page([("Alfa", "AAA")])
CELL_FRAGMENTS = [
    "Żółw",
    " \t\n",
    "a < b",
    "1 <> 2",
    "&amp;",
    "&amp;lt;",
    "&lt;x&gt;",
    "&lt;/td&gt;",
    "&nbsp;",
    "&lstrok;",
    "&#379;",
    "&#x17B;",
    "R&D ",
    "&am<b></b>p;",
    "<br/>",
    "<xtd>",
    "<track>",
    '<a href="/c?a=1&amp;b=2">link</a>',
    "<span title='a > b'>tip</span>",
    '<i title="<td>">it</i>',
    "<!-- </td><td>OLD</td></tr></table> -->",
]


class CompanyTableParser(HTMLParser):
    """Reference parser that extracts company table rows using the standard library."""

    def __init__(self, page: str) -> None:
        super().__init__()
        self.rows: list[list[str]] = []
        self.place = "before"
        self.feed(page)

    def handle_starttag(self, tag, attrs):
        if self.place == "before":
            if tag == "table" and dict(attrs).get("class") == LISTING_TABLE_CLASS:
                self.place = "table"
        elif self.place != "after" and tag in ("tr", "td", "th"):
            self.place = tag
            if tag == "tr":
                self.rows.append([])
            elif tag == "td":
                self.rows[-1].append("")

    def handle_endtag(self, tag):
        if self.place not in ("before", "after") and tag in ("table", "tr", "td", "th"):
            self.place = "after" if tag == "table" else "table"

    def handle_data(self, data):
        if self.place == "td":
            self.rows[-1][-1] += data


def create_pages_df(spark, pages):
    return make_df(spark, list(enumerate(pages)), "page_id long, html string")


def assert_rows_match_python_parser(pages_df) -> None:
    expected = [
        (page_id, row_no, cells)
        for page_id, page in collect_sorted_tuples(pages_df)
        for row_no, cells in enumerate(CompanyTableParser(page or "").rows[1:], 1)
    ]
    assert expected
    assert collect_sorted_tuples(listings.table_rows(pages_df)) == expected


def test_landed_page_rows_match_python_parser(spark, large_market_dir):
    pages_df = read_table(spark, large_market_dir, "listing_pages")
    assert_rows_match_python_parser(pages_df.select("page_id", "html"))


CELL_STRATEGY = st.builds(
    lambda tag, fragments: f"<{tag} id=x>{''.join(fragments)}</{tag} >",
    st.sampled_from(["td", "td", "TD", "th"]),
    st.lists(st.sampled_from(CELL_FRAGMENTS), max_size=4),
)


@given(st.lists(st.lists(CELL_STRATEGY, max_size=4), min_size=40))
def test_arbitrary_cell_content_matches_python_parser(spark, rows):
    body = "\n".join(f"<Tr>{' '.join(cells)}</tR>" for cells in rows)
    assert_rows_match_python_parser(
        create_pages_df(spark, [f"{TABLE_START_TAG}<tbody>{body}</tbody></table>"])
    )


def test_only_first_table_element_with_matching_class_is_parsed(spark):
    pages = [
        REAL_PAGE + DECOY_PAGE,
        f"<!-- {DECOY_PAGE} -->{REAL_PAGE}",
        f"<SCRIPT>let page = '{DECOY_PAGE}';</SCRIPT>{REAL_PAGE}",
        f"<script>if (a <!--b) {{}}</script>{REAL_PAGE}<!-- end -->",
        f"<!-- <script> -->{REAL_PAGE}<script></script>",
        f"<div data-page='{DECOY_PAGE}'></div>{REAL_PAGE}",
        DECOY_PAGE.replace("class=", "data-class=") + REAL_PAGE,
        DECOY_PAGE.replace('border"', 'border wide"') + REAL_PAGE,
        DECOY_PAGE.replace("custom", "CUSTOM") + REAL_PAGE,
        REAL_PAGE.replace(
            TABLE_START_TAG,
            f"<TABLE\ntitle='a > b' CLASS = '{LISTING_TABLE_CLASS}' id=1>",
        ),
    ]
    symbols = collect_sorted_tuples(
        listings.extract_listed_symbols(create_pages_df(spark, pages)),
        "page_id",
        "symbol",
    )
    assert symbols == [(page_id, "AAA.WA") for page_id in range(len(pages))]


def test_symbols_are_trimmed_and_row_numbers_preserved(spark):
    page = """<table class=main>
      <tr><td>First</td><td>is always</td><td>SKIPPED</td></tr>
      <tr><td> <a href="/a">Alfa &amp; Syn</a> </td><td>ALFA</td><td>&nbsp;aaa </td></tr>
      <tr><td>Unlisted</td><td>UNL</td><td> </td></tr>
      <tr><td>Short row</td><th>-</th><td>NOP</td></tr>
      <tr><td></td><td></td><td>1BB</td></tr>
    </table>"""
    symbols = listings.extract_listed_symbols(
        create_pages_df(spark, [page]), "main", ".XX"
    )
    assert collect_sorted_tuples(symbols) == [
        (0, 1, "aaa.XX", "Alfa & Syn"),
        (0, 4, "1BB.XX", ""),
    ]


def test_malformed_pages_do_not_fail_the_job(spark):
    malformed_pages = [
        None,
        "",
        TABLE_START_TAG[:-1],
        f"{TABLE_START_TAG}<tr><!--",
        f"<script>{REAL_PAGE}",
    ]
    oversized_pages = [
        TABLE_START_TAG + fragment * 200_000
        for fragment in ("<", "<a ", "<!--", "<tr", "<a b='")
    ]
    assert (
        collect_sorted_tuples(
            listings.extract_listed_symbols(
                create_pages_df(spark, malformed_pages + oversized_pages)
            )
        )
        == []
    )


def test_large_page_is_parsed_without_truncation(spark):
    page = make_listing_page([(f"Company {n}", f"T{n}") for n in range(30_000)])
    symbols = collect_sorted_tuples(
        listings.extract_listed_symbols(create_pages_df(spark, [page])),
        "row_no",
        "symbol",
    )
    assert symbols == [(n + 1, f"T{n}.WA") for n in range(30_000)]
