"""A small, complete set of input tables covering edge cases. All names, values and corrupt records are synthetic."""

import csv
import io
from datetime import date, datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tricurve.sources.tables import SCHEMAS
from tricurve.study import CALENDAR, MARKET

NAN = float("nan")
INF = float("inf")
INT_MAX = 2**31 - 1

# The last two titles sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_TITLES = [
    "",
    " a",
    "a ",
    "A",
    "a,b",
    '"q"',
    "back\\",
    "#tag",
    "null",
    "NaN",
    "é",
    "é",
    "ｚ",
    "\U00020bb7",
]

OTHER_SCHEMAS = {
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "supplier": "s_suppkey bigint, s_name string",
    "part": "p_partkey bigint, p_brand string",
    "lineitem": (
        "l_partkey bigint, l_suppkey bigint, l_quantity double, l_extendedprice double, l_shipdate timestamp_ntz"
    ),
}


def _random_walk(rng, scale):
    return scale * np.exp(rng.normal(0, 0.015, CALENDAR.length).cumsum())


def _generate_series(rng):
    articles = {title: _random_walk(rng, 500).round() for title in EDGE_CASE_TITLES}
    oscillation = 150 * np.sin(np.arange(CALENDAR.length) / 9)
    articles |= {
        "up": (articles["A"] + 200 + oscillation).round(),
        "down": (articles["A"] + 200 - oscillation).round(),
        "copy": articles["a,b"],
        "double": 2 * articles["a,b"],
        "negated": -articles["a,b"],
        "complement": 9000 - articles[" a"],
        "zero": np.zeros(CALENDAR.length),
        "also zero": np.zeros(CALENDAR.length),
        "even days": np.resize([7.0, 0.0], CALENDAR.length),
        "odd days": np.resize([0.0, 7.0], CALENDAR.length),
        "largest": np.full(CALENDAR.length, INT_MAX),
        "burst": np.where(np.arange(CALENDAR.length) == 40, INT_MAX, articles["a "]),
        "stopped": np.where(np.arange(CALENDAR.length) < 800, articles["#tag"], 0),
    }
    price_series = {
        "mean": (articles["up"] + articles["down"]) / 70,
        'min, "B"': np.minimum(articles["a,b"], articles['"q"']) / 9,
        "max ": np.maximum(articles[""], articles["null"]) / 3,
        "single\\": articles["#tag"] / 11,
        "constant": np.full(CALENDAR.length, 0.1),
        "zero": np.zeros(CALENDAR.length),
        "negative": -_random_walk(rng, 20),
        "free": _random_walk(rng, 40),
    }
    stocks = {
        f"{MARKET}_{name}": values.round(4) for name, values in price_series.items()
    }
    return (
        stocks
        | {"": _random_walk(rng, 5).round(7), "up": (articles["up"] / 4).round(2)},
        articles,
    )


def _to_step_rows(series, cast, invalid_values):
    rows = [
        (name, step, cast(value))
        for name, values in series.items()
        for step, value in enumerate(values, 1)
    ]
    name = next(iter(series))
    rows += [
        (name, 0, cast(9)),
        (name, 1001, cast(9)),
        (name, None, cast(9)),
        (None, 1, cast(9)),
    ]
    rows += [
        (name, 5, cast(-1)),
        (name, 6, None),
        (name, -INT_MAX - 1, cast(1)),
        (None, None, None),
    ]
    rows += rows[:20]
    rows += [
        ("two\r\nlines", step, cast(value))
        for step, value in enumerate(series[name], 1)
    ]
    rows += [("a\nb", 1, cast(1)), ("\r", 2, None)]
    rows += [
        ("1,000 rows with a hole", max(step, 2), cast(3)) for step in range(1, 1001)
    ]
    return [
        *rows,
        ("no steps", None, None),
        *((name, 7, invalid) for invalid in invalid_values),
    ]


def _generate_prices(rng, stocks):
    rows = [
        (name, day, float(values[min(max(step, 1), 1000) - 1]), 100.0)
        for name, values in stocks.items()
        for step in range(-10, 1050)
        if (day := CALENDAR.day(step)).weekday() < 5 and step // 9 != 30 + len(name)
    ]
    rows += [
        (name, day, price + 1, volume) for name, day, price, volume in rows[::301]
    ] + rows[::97]
    rows += [(name, day, price, None) for name, day, price, _ in rows[::211]]
    rows += [
        (name, day, invalid, 1.0)
        for name, day, _, _ in rows[::499]
        for invalid in (NAN, NAN, INF, None)
    ]
    rows += [(None, date(2019, 1, 1), 1.0, 1.0), ("undated", None, 1e-7, None)]
    rows += [("unpriced", date(2019, 1, 1), NAN, 1.0)]
    rows += [
        (f"{MARKET}_early", date(2018, 3, 31), 2.5e7, 1.0),
        (f"{MARKET}_padded", date(2021, 1, 6), 1.2345678, 1.0),
    ]
    rows += [
        ("split", date(2019, 1, day), price, 1.0)
        for day, price in enumerate([8.0] * 4 + [0.0] + [4.0] * 3, 1)
    ]
    rows += [
        ("typo", date(2019, 1, day), price, 1.0)
        for day, price in enumerate([8.0] * 3 + [80.0] + [8.0] * 3, 1)
    ]
    rows += [
        ("tie", date(2019, 1, 1), 0.0, 1.0),
        ("tie", date(2019, 1, 3), 0.03125, 1.0),
    ]
    return [rows[index] for index in rng.permutation(len(rows))]


def _generate_corrections(rng, stocks):
    names = [*list(stocks)[:4], "newly listed", None]
    corrections = [
        (
            names[rng.integers(len(names))],
            CALENDAR.day(int(rng.integers(990, 1010))) if rng.random() < 0.95 else None,
            [None, NAN, 12.5, float(rng.integers(1, 400))][
                rng.choice(4, p=[0.1, 0.1, 0.2, 0.6])
            ],
            None,
            bool(rng.random() < 0.3),
            datetime(2020, 12, 25) + timedelta(days=int(rng.integers(6)) * 10),
        )
        for _ in range(300)
    ]
    for name in (f"{MARKET}_padded", "never priced"):
        corrections.append(
            (name, date(2021, 1, 6), 1.0, None, True, datetime(2021, 2, 1))
        )
    rows = [(index, *correction) for index, correction in enumerate(corrections)]
    return rows + rows[::7]


def _generate_views(rng, articles):
    rows = []
    for name in [
        *EDGE_CASE_TITLES[:6],
        "up",
        "down",
        "zero",
        "even days",
        "odd days",
        "largest",
    ]:
        for step in range(-3, 1090):
            midnight = datetime.combine(CALENDAR.day(step), datetime.min.time())
            delay = timedelta(
                hours=int(
                    rng.choice([-1, 25, 47, 48, 900], p=[0.01, 0.9, 0.03, 0.03, 0.03])
                )
            )
            rows.append(
                (
                    name,
                    midnight,
                    int(articles[name][min(max(step, 1), 1000) - 1]),
                    midnight + delay,
                )
            )
    rows += [
        (name, hour + timedelta(hours=23), views, arrival)
        for name, hour, views, arrival in rows[::401]
    ]
    rows += [
        (name, hour, views, arrival + timedelta(days=700))
        for name, hour, views, arrival in rows[::503]
    ] + rows[::53]
    ts = datetime(2020, 6, 1)
    rows += [
        (None, ts, 1, ts),
        ("A", None, 1, ts),
        ("no counts", ts, None, ts),
        (None, None, None, ts),
    ] * 2
    rows += [
        ("robot", ts + timedelta(days=day), views, ts)
        for day, views in enumerate([2, 0, 3, INT_MAX])
    ]
    rows += [(f"rare {index}", ts + timedelta(days=index), 3, ts) for index in range(9)]
    return [rows[index] for index in rng.permutation(len(rows))]


def _lines(records, malformed_lines, file_names):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    lines = [*malformed_lines, *buffer.getvalue().split("\n"), *malformed_lines]
    return [
        (index, file_names[index % len(file_names)], line)
        for index, line in enumerate(lines)
    ]


def _format_price_lines(prices):
    records = [
        (name, day and f"{day:%m/%d/%Y}", price, volume)
        for name, day, price, volume in prices
        if price != INF
    ]
    suffixes = [
        "",
        ",",
        ",02/30/2019,1,1",
        ",1/2/2019,1,1",
        ",2019-01-02,1,1",
        ",01/02/19,1,1",
        ",01/02/0000,1,1",
    ]
    suffixes += [
        f",01/02/2019,{price},1"
        for price in ("12d", "0x1p3", "1_0", '"1,204.5"', "+.5e1", "5.", "-", "NaN")
    ]
    suffixes += [",01/03/2019,2,12k", ",01/04/2019,2,NaN", ",01/07/2019,2,1,extra"]
    suffixes += [',"01/08/2019","3",""', ",01/09/2019,4"]
    malformed_lines = [
        "",
        ",,,",
        "export interrupted",
        *(f"{MARKET}_damaged{suffix}" for suffix in suffixes),
    ]
    return _lines(
        records,
        malformed_lines,
        ["prices 1+1%20.txt", "007", "_b=c:d.txt", "größe.txt"],
    )


def _format_view_lines(views):
    records = [
        (name, hour and f"{hour:%Y%m%d%H}", count) for name, hour, count, _ in views
    ]
    suffixes = [
        "",
        ",2019010124,1",
        ",2019022900,1",
        ",20190101,1",
        ",201901010000,1",
        ",2019-01-01,1",
        ",2019010100",
    ]
    suffixes += [
        f",2019010205,{count}"
        for count in ("+5", "-2", "1.0", "1e3", "2147483648", "007", "many", "5,mobile")
    ]
    headers = ["article,timestamp,views", "article,timestamp,views,agent"]
    malformed_lines = [*headers, "", ",,", *(f"damaged{suffix}" for suffix in suffixes)]
    return _lines(records, malformed_lines, ["a.csv", "b.csv", "c.csv"])


def _generate_watches(rng, stocks, articles):
    def random_choice(names):
        return names[rng.integers(len(names))]

    stock_names = [*stocks, *[next(iter(stocks))] * 6, "tie", "unknown", None]
    titles = [*articles, "unknown", None]
    combiners = [*["avg", "min", "max"] * 5, "AVG", "median", None]
    triples = [
        (
            random_choice(stock_names),
            random_choice(titles),
            random_choice(titles),
            random_choice(combiners),
        )
        for _ in range(120)
    ]
    pairs = [("up", "down"), ("down", "up"), ("even days", "odd days")]
    pairs += [("a,b", "negated"), ("a,b", "double"), ("A", "A")]
    triples += [
        (stock_names[0], *pair, combiner)
        for pair in pairs
        for combiner in ("avg", "min")
    ]
    return [
        (index - 9, *triple, datetime(2021, 1, 1))
        for index, triple in enumerate(triples)
    ]


def _generate_embeddings(rng):
    dims_and_labels = [(8, 0)] * 20 + [(3, 0)] * 5 + [(8, 1)] * 2
    rows = [(rng.normal(size=dim).tolist(), label) for dim, label in dims_and_labels]
    rows += [rows[0], rows[0], ([0.0] * 8, 0), ([], 0), (None, 0), ([1.0] * 8, None)]
    rows += [([invalid, *[1.0] * 7], 0) for invalid in (NAN, INF, None)]
    rows += [([value], 2) for value in (1.0, -2.0, -3.0, 0.0)]
    return [(index, *row) for index, row in enumerate(rows)]


def _generate_line_items(rng):
    rows = [
        (
            int(rng.integers(7)),
            int(rng.integers(5)),
            float(rng.integers(1, 50)),
            round(rng.uniform(900, 9000), 2),
            datetime(1998, 3, 1) + timedelta(hours=int(rng.integers(26_000))),
        )
        for _ in range(1500)
    ]
    ship_date = datetime(1999, 1, 1)
    invalid_rows = [
        (7, 5, NAN, INF, ship_date),
        (7, 5, 1.0, 1.0, None),
        (None, None, 1.0, 1.0, ship_date),
    ]
    return [*rows, *rows[:40], *invalid_rows, (8, 6, 1.0, 1.0, datetime(1995, 1, 1))]


def write_edge_case_tables(output_dir):
    """Write all of the jobs' input tables to ``output_dir`` as Parquet."""
    rng = np.random.default_rng(11)
    stocks, articles = _generate_series(rng)
    prices = _generate_prices(rng, stocks)
    views = _generate_views(rng, articles)
    tables = {
        "stock_series": _to_step_rows(stocks, float, [NAN, INF]),
        "article_series": _to_step_rows(articles, int, []),
        "stock_prices": prices,
        "price_corrections": _generate_corrections(rng, stocks),
        "article_views": views,
        "price_lines": _format_price_lines(prices),
        "view_lines": _format_view_lines(views),
        "watched_triples": _generate_watches(rng, stocks, articles),
        "embeddings": _generate_embeddings(rng),
        "supplier": list(
            enumerate(["s", "s", "S", None, "t", "unpriced", "too early"])
        ),
        "part": list(
            enumerate(
                ["b", "b", "B", None, "c", "d", "e", "no usable line", "too early"]
            )
        ),
        "lineitem": _generate_line_items(rng),
    }
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL((SCHEMAS | OTHER_SCHEMAS)[name]))
        pq.write_table(
            pa.table(list(map(list, zip(*rows))), schema=schema),
            f"{output_dir}/{name}.parquet",
        )
