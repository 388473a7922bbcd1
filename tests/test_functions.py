"""Test column functions against pure Python references, using explicit and generated inputs."""

import csv
import io
from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gleanery.functions import clock, numbers, text, urls
from gleanery.functions.csv_text import csv_records
from gleanery.functions.markup import ROOT_ELEMENT, Page, Selector
from tests.support import plain
from tests.support.awkward import make_timestamp

# Each Hypothesis example runs a Spark job, so use few examples and batch many values into each.
batch_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def batch_strategy(element_strategy):
    return st.lists(element_strategy, min_size=60, max_size=60)


def evaluate(spark, function, values, data_type="string") -> list:
    df = spark.createDataFrame(
        [(value,) for value in values], f"value {data_type}"
    ).coalesce(1)
    return [row[0] for row in df.select(function("value")).collect()]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            numbers.grouped_double,
            {
                "1,23,456.5": 123456.5,
                "\xa012 ": 12.0,
                "-": None,
                "1d": None,
                "1e999": None,
            },
        ),
        (
            numbers.plain_double,
            {
                "-1.25": -1.25,
                "1,000.5": None,
                "NaN": None,
                "١٢": None,
                "0x1p3": None,
                None: None,
            },
        ),
        (
            numbers.grouped_long,
            {"1,234": 1234, "+7": 7, "12.0": None, "9223372036854775808": None},
        ),
        (
            numbers.integral_long,
            {
                "12.0": 12,
                "1.2e1": 12,
                "12.5": None,
                "1e-30": None,
                f"{2**63 - 1}.0": 2**63 - 1,
            },
        ),
        (
            numbers.first_integer,
            {"(II) (2019)": 2019, "(2019–2021)": 2019, "soon": None},
        ),
        (text.comma_list, {" a ,b,\xa0a,,": ["a", "b"], "": [], None: None}),
        (
            text.null_if_missing,
            {"N/A": None, "": None, "N/A ": "N/A ", "none": "none", None: None},
        ),
        (
            urls.host_of,
            {"HTTP://Site.example:80/x": "site.example", "mailto:a@b.example": ""},
        ),
        (
            urls.bare_domain,
            {
                "HTTPS://www.A.example/x": "a.example",
                "www.www.a": "www.a",
                "www.http://a": "http:",
            },
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_edge_cases(spark, function, cases):
    assert dict(zip(cases, evaluate(spark, function, cases))) == cases


@batch_settings
@given(batch_strategy(st.text("0019.,+-eEd \n\xa0", max_size=6)))
def test_number_parsing_matches_python(spark, values):
    def parse_double_and_long(column):
        return F.struct(numbers.plain_double(column), numbers.plain_long(column))

    assert evaluate(spark, parse_double_and_long, values) == [
        (plain.number(value), plain.whole(value)) for value in values
    ]


@batch_settings
@given(
    batch_strategy(st.text("aé🙂\N{ZERO WIDTH SPACE}" + text.WHITESPACE, max_size=8))
)
def test_whitespace_handling_matches_python(spark, values):
    def apply_whitespace_functions(column):
        return F.struct(
            text.strip_whitespace(column),
            text.shown_text(column),
            text.split_on_whitespace(column),
        )

    assert evaluate(spark, apply_whitespace_functions, values) == [
        (value.strip(), plain.normalize_whitespace(value), value.split())
        for value in values
    ]


@batch_settings
@given(
    batch_strategy(
        st.lists(
            st.sampled_from(['"', '""', ",", "a", " ", "\n", "\r\n", "\\"]), max_size=12
        ).map("".join)
    )
)
def test_csv_parsing_matches_python(spark, values):
    expected = [
        [record for record in csv.reader(io.StringIO(value, newline="")) if record]
        for value in values
    ]
    assert evaluate(spark, csv_records, values) == expected


def test_long_csv_fields_and_records(spark):
    csv_text = '"' + 'a""\n' * 50_000 + '"' + ",b" * 50_000
    assert evaluate(spark, csv_records, [csv_text]) == [
        [['a"\n' * 50_000] + ["b"] * 50_000]
    ]


def test_resolve_url_matches_rfc_3986_examples(spark):
    examples = """
        g:h g:h | g http://a/b/c/g | ./g http://a/b/c/g | g/ http://a/b/c/g/ | /g http://a/g | //g http://g
        | ?y http://a/b/c/d;p?y | g?y http://a/b/c/g?y | #s http://a/b/c/d;p?q#s | g?y#s http://a/b/c/g?y#s
        | ;x http://a/b/c/;x | . http://a/b/c/ | ./ http://a/b/c/ | .. http://a/b/ | ../g http://a/b/g
        | ../.. http://a/ | ../../../g http://a/g | /./g http://a/g | /../g http://a/g | g. http://a/b/c/g.
        | ..g http://a/b/c/..g | ./../g http://a/b/g | ./g/. http://a/b/c/g/ | g;x=1/../y http://a/b/c/y
        | g?y/../x http://a/b/c/g?y/../x | g#s/../x http://a/b/c/g#s/../x | http:g http:g
        | g//h/../i http://a/b/c/g//i | ? http://a/b/c/d;p? | HTTP://X/y/../z# HTTP://X/z#
        | ftp://x/y/../z ftp://x/y/../z
    """
    cases = dict(example.split() for example in examples.split("|")) | {
        "": "http://a/b/c/d;p?q",
        None: None,
    }
    resolved = evaluate(
        spark, lambda href: urls.resolve_url(F.lit("http://a/b/c/d;p?q#f"), href), cases
    )
    assert dict(zip(cases, resolved)) == cases
    base_urls = ["http://a", "http://a?x/y", "http://a/b#c/d"]
    assert (
        evaluate(
            spark, lambda base_url: urls.resolve_url(base_url, F.lit("g")), base_urls
        )
        == ["http://a/g"] * 3
    )


def test_slots_skip_nights_and_weekends(spark):
    slots = [
        make_timestamp(days=7 * week + day, hours=hour)
        for week in (-1, 0, 1, 2)
        for day in range(5)
        for hour in range(5)
    ]
    timestamps = [
        make_timestamp(hours=hour, microseconds=offset)
        for hour in range(-48, 200)
        for offset in (-1, 0, 1)
    ]

    def get_floor_and_ceil_slots(timestamp):
        return F.struct(
            clock.slot_timestamp(clock.floor_slot_index(timestamp)),
            clock.slot_timestamp(clock.ceil_slot_index(timestamp)),
        )

    expected = [
        (max(s for s in slots if s <= ts), min(s for s in slots if s >= ts))
        for ts in timestamps
    ]
    assert (
        evaluate(spark, get_floor_and_ceil_slots, timestamps, "timestamp_ntz")
        == expected
    )


def test_market_clock_ignores_session_timezone_dst(spark):
    timestamps = [
        datetime(2024, 3, 9) + timedelta(minutes=15 * step) for step in range(800)
    ] + [datetime(1960, 1, 3, 6)]

    def apply_clock_functions(timestamp):
        return F.struct(
            clock.local_time(timestamp),
            clock.truncate_to_local_hour(timestamp),
            clock.is_market_open(timestamp),
        )

    expected = [
        (
            local_ts,
            ts - timedelta(minutes=local_ts.minute),
            local_ts.strftime("%w") in "01234" and 11 <= local_ts.hour <= 15,
        )
        for ts, local_ts in zip(timestamps, map(plain.local, timestamps))
    ]
    assert (
        evaluate(spark, apply_clock_functions, timestamps, "timestamp_ntz") == expected
    )


HTML_FRAGMENTS = [
    *(
        "<div>",
        "</div>",
        "<P class='a b'>",
        "</p >",
        '<b CLASS="a" title="x > y">',
        "</b>",
        "<a class=b href=/x/>",
    ),
    *("</a>", "<br>", "<img class=a alt='<b>'/>", "<div/>", "<p class='&#97;' hidden>"),
    *("<!-- <div> -->", "<!doctype x>", "<b>&lt;</b>", "</br>", "<script/>", "<//div>"),
    *(
        "<script>'</div><b>'</script>",
        "<STYLE media=x>p>b{}</STYLE>",
        "text ",
        "&amp;",
        "&nbsp;",
        "1 < 2",
        "\n",
    ),
]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25).map("".join))
def test_page_parsing_matches_stdlib_html_parser(html):
    page, root = Page(html), plain.parse_html(html)
    cases = [
        (Selector(None), root.all()),
        (Selector("p", "class", has_word="a"), root.all("p", "a")),
        (Selector(None, "class", equals="a"), root.all(exact="a")),
    ]
    for selector, expected in cases:
        actual = [
            (page.text(index), page.attribute(index, "href"))
            for index in page.find(selector, ROOT_ELEMENT)
        ]
        assert actual == [
            (element.text, element.attributes.get("href")) for element in expected
        ]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            [*HTML_FRAGMENTS, "<br class=a>", "</b class=a>", "<b class=a>x</b>"]
        ),
        max_size=25,
    )
)
def test_attribute_search_on_fresh_page_matches_stdlib_html_parser(fragments):
    html = "".join(fragments)
    for tag in (None, "b"):
        page, expected = Page(html), plain.parse_html(html).all(tag, exact="a")
        matches = page.find(Selector(tag, "class", equals="a"), ROOT_ELEMENT)
        assert [page.text(index) for index in matches] == [
            element.text for element in expected
        ]


def test_closing_tags_are_matched_lazily():
    page = Page(
        '<ul><A class=go href="/a?x=1&amp;y&region=2"><b class=name>A &amp; B</b> Inc</A></ul>'
    )
    (link,), (name,) = (
        page.find(Selector(None, "class", equals=value), ROOT_ELEMENT)
        for value in ("go", "name")
    )
    assert (page.attribute(link, "href"), page.text(name)) == (
        "/a?x=1&y&region=2",
        "A & B",
    )
    assert page._ends is None
    assert page.text(link) == "A & B Inc"


@pytest.mark.parametrize(
    "piece", ["<b>", "<a x='", "<!--", "<script>", "</i>", "<", "9"]
)
def test_parser_handles_pathological_html(piece):
    # Synthetic pages that would hang or crash a naive parser.
    page = Page("<h1>top</h1>&#" + piece * 200_000)
    assert page.text(ROOT_ELEMENT).startswith("top")
