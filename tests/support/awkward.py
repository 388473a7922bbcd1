"""Edge-case test dataset. All rows are synthetic, including the malformed HTML and JSON."""

import json
import random
from datetime import date, datetime, timedelta

from gleanery.sources import tables

NAN, INF = float("nan"), float("inf")

# Sunday 11:05 in market local time: the first scheduled capture of the week.
BASE_TIME = datetime(2024, 1, 7, 5, 20)


def make_timestamp(**offset) -> datetime:
    return BASE_TIME + timedelta(**offset)


def make_table_html(attributes: str, rows) -> str:
    body = "".join(
        "<tr>" + "".join(f"<td>{cell}</td>" for cell in row) + "</tr>\n" for row in rows
    )
    return f"<table {attributes}><thead><tr><th>Head</th></tr></thead><tbody>{body}</tbody></table>"


def make_market_html(*rows) -> str:
    return make_table_html('class="table table-hover live-trading sortable"', rows)


def quote(symbol: str, ltp="10.5", quantity="100") -> list:
    return [symbol, ltp, "-1.25", "11", "9", "10", quantity]


def make_capture_row(
    capture_id: int,
    captured_at: datetime,
    html: str | None,
    status: int | None = 200,
    delay=1,
) -> tuple:
    return (
        capture_id,
        "https://market.example/",
        captured_at,
        captured_at + timedelta(seconds=delay),
        status,
        html,
    )


def make_tick_row(
    capture_id: int, captured_at: datetime, symbol, ltp, change=0.0, row_no=0
) -> tuple:
    return (
        capture_id,
        row_no,
        captured_at,
        captured_at,
        symbol,
        ltp,
        change,
        20.0,
        5.0,
        10.0,
        7,
    )


def make_history_html(*rows) -> str:
    return make_table_html("id=tblPriceHistory", rows)


def make_price_fields(trade_date, close="10.00", **overrides) -> list:
    fields = dict(
        sn="1",
        trade_date=trade_date,
        txns="5",
        high="12",
        low="9",
        close=close,
        volume="1000",
    )
    fields |= dict(turnover="9999", previous="10.00", change="0", percent="0")
    return list((fields | overrides).values())


def make_movie_card_html(
    rank="1.",
    name="Salt &amp; Stone",
    year="(I) (2019)",
    runtime="142 min",
    votes="\nVotes:\n1,234\n",
) -> str:
    return f"""<div class="wide lister-item-content"><a name="top">skip</a><h3 class="lister-item-header">
        <span class="lister-item-index">{rank}</span><a href="/title/1">{name}</a>
        <span class="lister-item-year text-muted unbold">{year}</span></h3><span class="runtime">{runtime}</span>
        <span class="genre">\nAction, Drama&nbsp; </span><strong>8.4</strong>
        <p class="sort-num_votes-visible">{votes}</p></div>"""


def make_next_link_html(href: str) -> str:
    return f'<a class="lister-page-next next-page" href="{href}">Next</a>'


def make_company_link_html(name: str, href: str | None) -> str:
    href_attr = "" if href is None else f' href="{href}"'
    return f'<a class="WxyYeI15LZ5U_DOM0z8F"{href_attr}><b class="CBY8yVfV0he1Zbv9Zwjx">{name}</b></a>'


def make_company_html(name: str, domain: str | None) -> str:
    domain_html = (
        ""
        if domain is None
        else f'<div class="inline-block group-hover:underline">{domain}</div>'
    )
    return f"<h1>{name}</h1>{domain_html}"


def _make_quote_ticks() -> list[tuple]:
    choice = random.Random(1).choice
    timestamps = [
        make_timestamp(days=d, minutes=m)
        for d in (-1, 0, 4, 5, 9)
        for m in (-6, -5, 0, 55, 294, 295, 775)
    ]
    timestamps += [
        make_timestamp(microseconds=1),
        make_timestamp(microseconds=-1),
        make_timestamp(minutes=295, microseconds=-1),
        make_timestamp(days=14, hours=1),
    ]
    rows = []
    for capture_id in range(160):
        captured_at = timestamps[capture_id % len(timestamps)]
        received_at = captured_at + timedelta(seconds=choice([0, 60, 60.000001, 9000]))
        for row_no in range(4):
            ltp = choice(
                [
                    10.0,
                    10.0,
                    10.0,
                    10.004,
                    20.0,
                    5.0,
                    100.0,
                    1.0,
                    0.0,
                    -3.0,
                    NAN,
                    INF,
                    None,
                ]
            )
            change = choice([0.0, -0.0, 5.0, -5.0, 4.99, 7.5, NAN, -INF, None])
            other_fields = choice(
                [
                    (12.0, 9.0, 10.0, 5),
                    (9.0, 12.0, NAN, 0),
                    (INF, None, 30.0, None),
                    (NAN, 9.0, 1.0, -4),
                ]
            )
            symbol = choice(["A", "A", "A", "a", "A ", "", "É", "🙂", None])
            rows.append(
                (
                    capture_id,
                    row_no,
                    captured_at,
                    received_at,
                    symbol,
                    ltp,
                    change,
                    *other_fields,
                )
            )
        stale_ltp = choice([None, NAN, INF, None, None, 3.0])
        rows.append(
            (
                capture_id,
                4,
                captured_at,
                received_at,
                "FROZEN",
                stale_ltp,
                0.0,
                1.0,
                1.0,
                1.0,
                1,
            )
        )
    rows += [
        make_tick_row(900, make_timestamp(days=7, hours=1), "WEEK", 1.0),
        make_tick_row(
            901, make_timestamp(days=7, hours=1, microseconds=-1), "OLD", 1.0
        ),
    ]
    rows += [
        make_tick_row(902, make_timestamp(hours=1), f"S{n:02}", 9.0, 1.0 + n % 3, n)
        for n in range(14)
    ]
    return rows + rows[::7] + rows[:1] * 50


def _make_market_pages() -> list[tuple]:
    hidden_table = make_market_html(quote("GHOST"))
    non_matching_table = make_table_html(
        'class="table table-hover sortable live-trading"', [quote("DECOY")]
    )
    malformed_html = "<TABLE id=x CLASS='table table-hover live-trading sortable'><TBODY><TR><TD><img alt='a > b'><b>UP&amp;"
    malformed_html += (
        "</TD>" + "<td>\n 1,23,456&nbsp;</td><td>&#45;2e0</td>" + "<td>+7</td>" * 5
    )
    malformed_rows = [quote("B", "1d"), quote("C", "1", "12.0"), ["D", "1"], []]
    rows = [
        make_capture_row(
            1,
            make_timestamp(),
            f"<!-- {hidden_table} --><script>'{hidden_table}'</script>{non_matching_table}"
            + make_market_html(quote("A"), quote("B")),
        ),
        make_capture_row(
            3,
            make_timestamp(hours=1),
            make_market_html(
                quote("A", "3"), quote("A", "4", "16,777,217"), quote("A ", "5")
            ),
        ),
        make_capture_row(
            2, make_timestamp(hours=1), make_market_html(quote("A", "2")), delay=60
        ),
        make_capture_row(
            4,
            make_timestamp(seconds=59),
            make_market_html(*map(quote, ["", "NA", 'Q"\\,', " x\r\ny\n", "#1"])),
            delay=61,
        ),
        make_capture_row(
            5,
            make_timestamp(hours=2),
            make_market_html(quote("A", "99"), *malformed_rows),
        ),
        make_capture_row(
            6,
            make_timestamp(hours=2),
            make_market_html(
                ["E", "1", "1,0", "1", "1", "1", "1"], quote("F", "1e999", "9" * 20)
            ),
        ),
        make_capture_row(
            7, make_timestamp(hours=3), make_market_html(quote("A", "500")), status=500
        ),
        make_capture_row(
            8, make_timestamp(hours=3), make_market_html(quote("A", "501")), status=None
        ),
        make_capture_row(9, make_timestamp(hours=3), None),
        make_capture_row(10, make_timestamp(hours=3), non_matching_table),
        make_capture_row(11, make_timestamp(hours=4), make_market_html()),
        make_capture_row(
            12,
            make_timestamp(days=5),
            make_market_html(quote("B", ".5"), quote("FRIDAY", "5.")),
            status=304,
        ),
        make_capture_row(13, make_timestamp(minutes=1), malformed_html),
        make_capture_row(14, make_timestamp(hours=4), ""),
    ]
    return rows + rows[:5]


def _make_quote_files() -> list[tuple]:
    header = "Symbol,LTP,Percentage_Change,High,Low,Open,Quantity"
    csv_texts = [
        f'{header}\nA,1,2,3,4,5,6\n\n"B, ""b""\r\n\n",1, 2 ,3,4,5,16777217\nA,7,8,9,10,11,12.0',
        "Quantity,Symbol,Board,LTP\r\n\r\n1e2,A,main,N/A\r\n9007199254740993,NEW,,3\r\n5,NA,,4\r\n",
        "",
        "\n\r\n",
        header + "\n",
        f"{header}\nA,1,2,3,4,5\n",
        f"{header}\nA,1,2,3,4,5,6,7\n",
        f"{header}\nA,1,2,3,4,5,6.5\n",
        f'{header}\nA,"1,000",2,3,4,5,6\n',
        f'{header}\n,1,2,3,4,5,6\n"",1,2,3,4,5,6\nNA,1,2,3,4,5,6\n5" disk,1,2,3,4,5,6\n',
        f"{header}\nnull,junk,2,3,4,5,6\nA,0,0,0,0,0,0\n",
        "Symbol,LTP,LTP\nA,1,2\n",
        "symbol,LTP\nA,1\n",
        "Symbol\nBARE\nB\n",
        '"Symbol","Open",\na,,\n',
        f"{header}\nA,1,2,3,4,5,9223372036854775808\n",
    ]
    return [
        (file_id, make_timestamp(hours=-(file_id // 2)), text)
        for file_id, text in enumerate(csv_texts)
    ]


def _make_live_market() -> list[tuple]:
    symbols = ["B", "A", "A", None, None, "a", "GONE", "WEEK", "OLD", "OLD", "FROZEN"]
    sectors = [None, "Banks", "unknown"]
    rows = [
        (50 - n, symbol, 1.0, NAN, INF, None, 2.0, n, sectors[n % 3], "note")
        for n, symbol in enumerate(symbols)
    ]
    return [*rows, (99, "S00", 9.0, 1.0, 20.0, 5.0, 10.0, 7, "Hotels", None)]


def _make_history_pages() -> list[tuple]:
    valid_html = make_history_html(
        make_price_fields("2024-01-07", "1,010.5"),
        make_price_fields("2024-01-08"),
        make_price_fields("2010-01-01"),
        make_price_fields("2009-12-31"),
    )
    invalid_rows_html = make_history_html(
        make_price_fields("N/A"),
        make_price_fields("2023-02-30"),
        make_price_fields("2023-02-30", turnover="nan"),
        make_price_fields("2024-01-02", turnover="&lt;NA&gt;"),
        make_price_fields("2024-01-03", high="pending"),
        make_price_fields("2024-01-04", txns="junk") + ["extra"],
        make_price_fields("2024-01-05", volume=""),
        make_price_fields("2024-01-06", "0"),
        make_price_fields("2024-01-07", "11", percent="1 %"),
        ["No data"],
    )
    multi_tbody_html = valid_html.replace("</tr>\n", "</tr></tbody><tbody>", 1)
    pages = [
        ("A", 1, make_history_html(make_price_fields("2020-01-01"))),
        ("A", 1, valid_html),
        ("A", 1, None),
        ("A", 2, multi_tbody_html),
    ]
    pages += [
        ("A", 4, valid_html),
        ("A", 5, invalid_rows_html),
        ("A", 7, None),
        ("A", 307, valid_html),
        ("A", 0, valid_html),
    ]
    pages += [
        ("", 306, valid_html),
        ('odd",\n', 1, valid_html),
        ("NULLS", 2, None),
        ("E", 1, make_history_html()),
        ("E", 2, "<p>"),
    ]
    return [
        (page_id, symbol, page_no, make_timestamp(), html)
        for page_id, (symbol, page_no, html) in enumerate(pages)
    ]


def _make_price_rows() -> list[tuple]:
    rng = random.Random(2)
    rows = []
    for symbol, n_days in [("A", 600), ("a", 40), ("B", 11), ("ONE", 1)]:
        for days_ago in rng.sample(range(n_days * 2), n_days):
            close = f"{rng.uniform(9, 11):.1f}"
            percent = f"{rng.uniform(-3, 3):.2f}"
            rows.append(
                (
                    symbol,
                    make_price_fields(
                        str(date(2024, 1, 25) - timedelta(days_ago)),
                        close,
                        percent=percent,
                    ),
                )
            )
    rows += [
        ("FLAT", make_price_fields(f"2023-{month:02}-01"))
        for month in (*range(1, 6), *range(7, 13))
    ]
    for close in [
        "10.00",
        "10.005",
        " 1e1\xa0",
        "0",
        "-1",
        "1d",
        "1,000",
        "NaN",
        "inf",
        "1e999",
        "",
        None,
    ]:
        rows.append(("A", make_price_fields("2024-01-07", close)))
    rows += [
        ("A", make_price_fields(text))
        for text in [
            "2024-01-08",
            "2023-02-29",
            "2024-1-9",
            " 2024-01-09",
            "NA",
            None,
            "None",
        ]
    ]
    rows += [
        ("B", make_price_fields("2024-01-11", previous="0", volume="n/a")),
        ("B", make_price_fields("2024-01-16", sn="1.0", high="-")),
    ]
    rows += [("JUNK", [None] * 11), ("JUNK", ["null"] * 11)]
    return [
        (row_id, symbol, *fields)
        for row_id, (symbol, fields) in enumerate(rows + rows[:5])
    ]


def _make_web_pages() -> list[tuple]:
    rows = []

    def add_page(url, kind, html, is_start=False, status=200, facet_no=None, hours=0):
        url = url if "//" in url else f"https://site.example/{url}"
        rows.append(
            (
                len(rows),
                url,
                kind,
                facet_no,
                is_start,
                make_timestamp(hours=hours),
                status,
                html,
            )
        )

    for n in range(1, 41):
        add_page(
            f"long/?p={n}",
            "movie_list",
            make_movie_card_html(f"{n}.") + make_next_link_html(f"?p={n + 1}"),
            is_start=n == 1,
        )
    malformed_cards = (
        make_movie_card_html("1,001.")
        + make_movie_card_html(year="(TBA)")
        + make_movie_card_html(runtime="2 h")
        + make_movie_card_html(votes="12")
        + make_movie_card_html(name=" ")
    )
    add_page(
        "loop/a",
        "movie_list",
        malformed_cards
        + '<div class="lister-item-content">'
        + make_next_link_html("./b"),
        is_start=True,
    )
    add_page(
        "loop/b",
        "movie_list",
        make_movie_card_html() + make_next_link_html("../loop/c"),
    )
    add_page(
        "loop/c",
        "movie_list",
        make_next_link_html("//site.example/loop/b"),
        is_start=True,
    )
    add_page(
        "self",
        "movie_list",
        make_movie_card_html() + make_next_link_html(""),
        is_start=True,
    )
    add_page(
        "merge",
        "movie_list",
        make_next_link_html("/long/?p=25") + make_next_link_html("/self"),
        is_start=True,
    )
    add_page(
        "bare",
        "movie_list",
        '<a class="lister-page-next next-page">' + make_next_link_html("/self"),
        is_start=True,
    )
    unclosed_link = '<a href="mailto:x@y.example">&nbsp;Mail\n me'
    add_page(
        "fragment",
        "movie_list",
        make_next_link_html("/orphan#top") + unclosed_link,
        is_start=True,
    )
    add_page(
        "orphan",
        "movie_list",
        make_movie_card_html()
        + '<a href="/down">x</a><a href="/down#y"></a><a href="ftp://f.example/">',
    )
    add_page("to-company", "movie_list", make_next_link_html("/moved"), is_start=True)
    add_page("moved", "movie_list", make_movie_card_html(), is_start=True)
    add_page("moved", "company", make_company_html("Moved", None), hours=1)
    for hours, (status, html) in enumerate([(429, "x"), (None, "x"), (200, None)]):
        add_page("down", "movie_list", html, is_start=True, status=status, hours=hours)
    refetches = [
        (0, 500, "e"),
        (0, 200, "1"),
        (0, 200, "2"),
        (3, 200, "2"),
        (30, 200, "1"),
        (30, 404, "e"),
    ]
    for hours, status, html in refetches:
        add_page(
            "HTTP://Upper.example:80/x", "company", html, status=status, hours=hours
        )

    company_links = (
        make_company_link_html(" Acme\n &amp;  Co ", "/c/0")
        + make_company_link_html('"Q", Inc', "c/1")
        + make_company_link_html("Again", "/c/0")
    )
    company_links += (
        make_company_link_html("No link", None)
        + make_company_link_html("No page", "/c/0#x")
        + make_company_link_html("No domain", "/moved")
    )
    for facet_no in (7, 8, 46, 47, None):
        add_page(
            f"list?f={facet_no}",
            "facet",
            company_links,
            facet_no=facet_no,
            is_start=facet_no == 8,
        )
    add_page(
        "list?uneven",
        "facet",
        company_links + '<i class="CBY8yVfV0he1Zbv9Zwjx">Spare</i>',
        facet_no=9,
    )
    add_page("list?empty", "facet", "", facet_no=10)
    for n in range(30):
        add_page(
            f"c/{n}",
            "company",
            make_company_html(
                f"FIRM É{n // 2}", f"HTTPS://www.D{(n + 1) // 2}.example/about"
            ),
        )
    incomplete_companies = [
        ("d0.example", ""),
        (" ", "www."),
        ("", None),
        ("firm  é3", None),
        ("", "d9.example"),
    ]
    for n, (name, domain) in enumerate(incomplete_companies):
        add_page(f"other/{n}", "company", make_company_html(name, domain))
    return rows


def _make_pages() -> list[tuple]:
    return [
        (
            1,
            None,
            "<TITLE>A &amp;\n B</title><div><h1>One<b>two</div>out<h1></h1><style>h1{}</style>",
        ),
        (
            2,
            "u",
            "<p CLASS=ad>x<span class='ad'>&nbsp;y</span></p><p class='ad big'>z</p><img class=ad>text",
        ),
        (3, "u", None),
        (
            4,
            "u",
            "<footer>1<script>var t = '</footer>'</script></p>2<br/><h1/>3</FOOTER >4",
        ),
        (5, "u", "<!-- <h1>no</h1> --><footer>a < b &c"),
    ]


def _make_movies() -> list[tuple]:
    choice = random.Random(3).choice
    names = [
        "The One",
        "tHE two",
        " the x",
        "Theory",
        'a "b", \\c',
        "line\nbreak\r\n\t",
        "मेलो 🎬",
        "",
        "NA",
        None,
    ]
    genres = [
        "Drama",
        "Drama, Crime",
        " Drama ,\xa0Drama,,",
        "drama",
        "Mystery,War",
        "",
        ",",
        None,
    ]
    rows = []
    for load_id in range(12):
        list_name = choice(["top", "top", "Top", "new"])
        for _ in range(12):
            fields = [
                choice([1, 2, 3, 9, None]),
                choice(names),
                choice([1949, 1950, 2021, -5, None]),
            ]
            fields += [choice([-1, 0, 59, 60, 80, 150, 151, 240, None]), choice(genres)]
            fields += [choice(["8.0", "8", "10", " 9.1 ", "8,5", "", "NaN", None])]
            fields += [choice([0, 19_999, 20_000, 500_000, None])]
            rows.append(
                (
                    len(rows),
                    load_id,
                    list_name,
                    make_timestamp(days=-(load_id // 2), hours=choice([0, 1])),
                    *fields,
                )
            )
    return rows


def _make_doc_store() -> list[tuple]:
    def make_company(*funding_rounds, **overrides):
        return {
            "name": "N",
            "location": {"country": "NP"},
            "tags": [None],
            "rounds": list(funding_rounds),
        } | overrides

    large_round = {"stage": "a", "amount": 1e6}
    films = [
        {
            "rank": 2,
            "name": "É\n",
            "release_year": 1990,
            "genre": ["X", "X", None, 1],
            "rating": 8,
            "vote_count": 5,
        },
        {
            "rank": "7",
            "name": 7,
            "release_year": 1999.5,
            "genre": "X, Y",
            "rating": " 7.5 ",
            "vote_count": "9",
        },
        {
            "rank": [0, "9", 1.5],
            "release_year": 2e3,
            "genre": [["X"]],
            "tags": [],
            "details": {"gross": 1, "x": {}},
        },
        {
            "rank": [[5]],
            "release_year": -11,
            "duration_in_min": 90,
            "tags": "[1]",
            "details": [{"country": "NP"}],
        },
        {
            "rank": True,
            "Rank": 9,
            "release_year": 2001,
            "genre": "Z",
            "vote_count": None,
            "details": {"country": "NP"},
        },
        {
            "rank": 1,
            "vote_count": 2**63,
            "rating": "junk",
            "details": '{"country": "text"}',
        },
        {"rank": {"a": 2}, "vote_count": 2**53 + 1, "_id": "inner"},
        {},
    ]
    reviews = [
        {"film": "0", "stars": 5},
        {"film": "0", "stars": "5"},
        {"film": 1},
        {"film": "none"},
        {"film": "9"},
    ]
    companies = [
        make_company(
            large_round,
            {"stage": "b", "amount": 2_000_000},
            None,
            large_round,
            parent="0",
        ),
        make_company(
            large_round | {"amount": 1},
            large_round | {"stage": "c"},
            large_round | {"amount": "5000000"},
            parent="0",
        ),
        make_company(large_round, closed=None, parent="3"),
        make_company(large_round, tags=[], parent="4"),
        make_company(large_round, location={"country": 1}, parent="2"),
        make_company(parent="2"),
        make_company(7, [large_round], parent="unknown"),
        {"rounds": large_round, "parent": 6},
        *({"parent": str(n - 1)} for n in range(8, 30)),
    ]
    nested_doc = {
        "a.b": 1,
        "a": {"b": 2.5, "": {"d": {"e": {"f": {"g": {"h": {"i": False}}}}}}},
    }
    wide_doc = {f"field {n}": [n, str(n), {"n": None}] for n in range(300)}
    collections = {
        ("catalog", "films"): films,
        ("catalog", "reviews"): reviews,
        ("archive", "films"): films[:2],
        ("Catalog", "films"): films[:1],
        ("directory", "companies"): companies,
        ("scratch", "notes"): [
            nested_doc,
            {"a": {"b": None}},
            wide_doc | {"z": 1},
            wide_doc | {"z": "1"},
            wide_doc | {"Z": 1},
        ],
    }
    invalid_docs = [
        '{"rank": 5',
        '{"rank": 5} x',
        '{"rank": 5},{}',
        '[{"rank": 5}]',
        '"{}"',
        "{'rank': 5}",
        "null",
        "",
    ]
    rows = []
    for (database, collection), documents in collections.items():
        for doc_id, text in enumerate(
            [f" {json.dumps(document)}\n" for document in documents] + invalid_docs
        ):
            rows.append((1000 - len(rows), database, collection, str(doc_id), text))
    return rows


def _make_doc_inserts() -> list[tuple]:
    insert_one_payloads = [
        '{"_id": "new", "a": null}',
        '{"_id": "0"}',
        '{"_id": "9"}',
        '{"_id": 5}',
        '{"_id": null}',
        "{}",
        "{}",
    ]
    insert_one_payloads += [
        "[{}]",
        '{"a": 1',
        '{"a": 1} {}',
        "dict(a=1)",
        '"{}"',
        "",
        '{"a": 1, "a": {"_id": "x"}}',
    ]
    insert_many_payloads = [
        '[{"_id": "new"}, {"_id": "b"}, {"_id": "b"}, {"c": [1, 2.5]}]'
    ]
    insert_many_payloads += ["[]", "[{}, 1]", "[{}, null]", "{}", "[[{}]]"]
    commands = [("catalog", "films", False, text) for text in insert_one_payloads] + [
        ("catalog", "films", True, text) for text in insert_many_payloads
    ]
    commands.append(("inbox", "notes", False, '{"_id": "0"}'))
    return [
        (command_id, make_timestamp(minutes=-(command_id // 3)), *command)
        for command_id, command in enumerate(commands)
    ]


def _make_dag_runs() -> list[tuple]:
    jobs = ["market_poll", "Market_poll", "market_poll ", "o'x"]
    return [(date(2024, 1, day), job) for day in (7, 7, 15) for job in jobs]


def _make_run_log() -> list[tuple]:
    choice = random.Random(4).choice
    timestamps = [
        "2024-01-07 11:05:01",
        "2024-01-07 11:05:01.000001+05:45",
        "2024-03-10 02:30:00-00:30",
    ]
    timestamps += [
        "2024-01-07 00:00:00+23:59",
        "2023-02-29 10:00:00",
        "2024-01-07 24:00:00",
    ]
    timestamps += ["2024-01-07 11:05:01.123", "2024-01"]
    log_lines = [f"This Script ran at:  {timestamp}." for timestamp in timestamps]
    log_lines += [
        log_lines[0] * 2,
        log_lines[0] + "\n",
        log_lines[0].replace("  ", " "),
        "",
        None,
    ]
    rows = []
    for run_id in range(150):
        started_at = make_timestamp(
            seconds=600 * choice(range(100, 130)), microseconds=choice([0, 0, 0, 1])
        )
        job = choice(["market_poll", "market_poll", "market_poll ", "other", None])
        logical_day = choice([7, 8, 15, None])
        outcome = choice(
            [
                "success",
                "success",
                "Failed",
                None,
                "failed" if logical_day != 15 else None,
            ]
        )
        rows.append(
            (
                run_id,
                job,
                logical_day and date(2024, 1, logical_day),
                started_at,
                outcome,
                choice(log_lines),
            )
        )
    rows.append(
        (150, "once", date(2024, 1, 9), make_timestamp(), "success", log_lines[0])
    )
    return rows + rows[::5]


EDGE_CASE_ROWS = {
    tables.QUOTE_TICKS: _make_quote_ticks(),
    tables.MARKET_PAGES: _make_market_pages(),
    tables.QUOTE_FILES: _make_quote_files(),
    tables.LIVE_MARKET: _make_live_market(),
    tables.HISTORY_PAGES: _make_history_pages(),
    tables.PRICE_ROWS: _make_price_rows(),
    tables.WEB_PAGES: _make_web_pages(),
    tables.PAGES: _make_pages(),
    tables.MOVIES: _make_movies(),
    tables.DOC_STORE: _make_doc_store(),
    tables.DOC_INSERTS: _make_doc_inserts(),
    tables.DAG_RUNS: _make_dag_runs(),
    tables.RUN_LOG: _make_run_log(),
}
