"""A small made-up warehouse: six cities, seven products, eight salesmen and 36 sales of two lines."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

CITIES = [(1, "Larkmoor", "NV"), (2, "Tindale", "OK"), (3, "Port Esker", "ME"), (4, "Quillan", "NV"), (5, "Saint Ovin", "TX"), (6, "Ägersund", "ME")]
PRODUCTS = [
    (1, "Lantern", "Camping", "39.90"), (2, "Canvas tent", "Camping", "410.00"), (3, "Kettle", "Kitchen", "28.75"), (4, "Cast pan", "Kitchen", "64.20"),
    (5, "Hand saw", "Tools", "33.10"), (6, "Work bench", "Tools", "285.00"), (7, "Rope, 20 m", "Camping", "17.45"),
]
SALESMEN = [(i, name) for i, name in enumerate(("Ada Brook", "Ben Orr", "Cleo Finn", "Dov Hale", "Eli Marsh", "Fay Tull", "Gus Wren", "Hal Yates"), 1)]
FIRST_DAY, DAYS = date(2024, 1, 1), 91
COMMIT_START = datetime(2024, 4, 1)


def headers():
    """Sales as ``(id, salesman, city, date)``; the first two lie on the bounds of February."""
    rng = random.Random(36)
    days = [date(2024, 2, 1), date(2024, 2, 28), *(FIRST_DAY + timedelta(days=rng.randrange(DAYS)) for _ in range(34))]
    return [(n, rng.randint(1, 8), rng.randint(1, 6), day) for n, day in enumerate(days, 1)]


def items():
    """Lines as ``(id, sale, product, quantity, unit price, committed)``; sale n has lines 2n - 1 and 2n."""
    rng = random.Random(72)
    prices = {i: Decimal(price) for i, _, _, price in PRODUCTS}
    out = []
    for line in range(1, 2 * len(headers()) + 1):
        product = rng.randint(1, 7)
        price = prices[product] - Decimal(rng.randrange(0, 500)) / 100
        out.append((line, (line + 1) // 2, product, rng.randint(1, 6), price, COMMIT_START + timedelta(minutes=line)))
    return out


def lines_between(start, end):
    """``(salesman, city, amount)`` of the lines sold in a period, both days included."""
    sale = {n: (salesman, city, day) for n, salesman, city, day in headers()}
    return [(*sale[n][:2], quantity * price) for _, n, _, quantity, price, _ in items() if date.fromisoformat(start) <= sale[n][2] <= date.fromisoformat(end)]


def ranking(member, start, end):
    """``(id, total)`` of salesmen (0) or cities (1), best first."""
    total = Counter()
    for line in lines_between(start, end):
        total[line[member]] += line[2]
    return sorted(total.items(), key=lambda t: (-t[1], t[0]))


def revenue_up_to(line):
    return sum(quantity * price for n, _, _, quantity, price, _ in items() if n <= line)


def feed_payload():
    body = "".join(f"<return><id>{i}</id><name>{n}</name></return>" for i, n in SALESMEN)
    return f'<getAllSalesmenResponse xmlns="urn:example:sales">{body}</getAllSalesmenResponse>'


def write_sources(spark, folder):
    """Write the six raw tables of the seed under ``folder``."""
    spark.createDataFrame(headers(), "id long, salesman_id long, city_id long, date date").write.parquet(f"{folder}/sale_headers.parquet")
    spark.createDataFrame(
        items(), "id long, sale_id long, product_id long, quantity int, unit_price decimal(10,2), committed_at timestamp"
    ).write.parquet(f"{folder}/sale_items.parquet")
    spark.createDataFrame([(str(i), n, s) for i, n, s in CITIES], "id string, name string, state string").write.parquet(
        f"{folder}/city_file.parquet"
    )
    spark.createDataFrame([(str(i), n, c, p) for i, n, c, p in PRODUCTS], "id string, name string, category string, base_price string").write.parquet(
        f"{folder}/product_file.parquet"
    )
    spark.createDataFrame([(1, datetime(2024, 1, 1), feed_payload())], "response_id long, fetched_at timestamp, payload string").write.parquet(
        f"{folder}/salesman_feed.parquet"
    )
    spark.createDataFrame(
        [(1, datetime(2024, 3, 1), datetime(2024, 3, 2), None, "schedule")],
        "run_id long, interval_start timestamp, interval_end timestamp, top_n int, triggered_by string",
    ).write.parquet(f"{folder}/report_runs.parquet")
    return folder
