"""Order fills and redelivered files on small tapes whose results are worked out by hand."""

from orderflow.operators.corrections import delivered_name, delivery_changes
from orderflow.operators.fills import replay_orders
from orderflow.sources.catalog import raw_file_catalog
from tests.small_tables import FILES_SCHEMA, REFS_SCHEMA, TAPE_SCHEMA, es_refs, ts

DAY = ts("2024-02-05 00:00:00").date()
TRADES = "instrument_id string, date date, symbol string, ts_event timestamp, sequence bigint, price double, size bigint"


def trade(time, sequence, price, size, symbol="ESH4"):
    return ("ES", DAY, symbol, ts(f"2024-02-05 {time}"), sequence, price, size)


def test_orders_take_their_share_until_they_are_filled(spark):
    rows = [
        trade("15:00:00", 1, 100.0, 15),  # one contract at the first price
        trade("15:00:01", 3, 101.0, 10),  # ties on time go by sequence: this is the third print
        trade("15:00:01", 2, 100.5, 5),
        trade("15:00:02", 4, 99.0, 0),
        trade("15:05:00", 5, 102.0, 30),
        trade("15:09:00", 6, 500.0, 1000),  # long after the orders are done
        trade("15:00:00", 7, 1.0, 900, "ESH4-ESM4"),
        trade("15:00:00", 8, 90.0, 9, "ESM4"),  # too little volume for any contract
    ]
    refs = spark.createDataFrame(es_refs(), REFS_SCHEMA)
    found = replay_orders(spark.createDataFrame(rows, TRADES), refs, (3, 5)).orderBy("symbol", "order_size").drop("instrument_id", "date").collect()
    assert [tuple(r) for r in found] == [
        ("ESH4", 3, 100.0, 3, (100 + 100.5 + 101) / 3, 2 + 4, ts("2024-02-05 15:00:01")),
        ("ESH4", 5, 100.0, 5, (100 + 100.5 + 101 + 2 * 102) / 5, 2 + 4 + 2 * 8, ts("2024-02-05 15:05:00")),
        ("ESM4", 3, 90.0, 0, None, 0, None),
        ("ESM4", 5, 90.0, 0, None, 0, None),
    ]


def test_each_delivery_is_compared_with_the_one_before(spark):
    first, second, third, empty = (f"2024-01/x-{name}.dbn" for name in ("2024-02-05.trades", "20240205.trades.r2", "20240205.trades.r10", "2024_02_05.trades.r11"))
    at = ts("2024-02-05 15:00:00")
    row = lambda file, sequence, size, price=1.0: (sequence, at, None, "ESH4", price, size, "A", 0, file)
    rows = [
        row(first, 1, 5), row(first, 1, 5), row(first, 2, 7), row(first, None, None), row(first, 4, 1),
        row(second, 1, 5), row(second, 2, 9), row(second, None, None), row(second, 5, 2), row(second, 5, 3),
        row(third, 5, 3), row(third, 5, 2), row("2024-01/x-20240206.trades.dbn", 1, 100),
    ]
    files = [(path, "trades", 1, ts(f"2024-02-0{6 + i} 00:00:00")) for i, path in enumerate((first, second, third))]
    files += [("2024-01/x-20240206.trades.dbn", "trades", 1, at), (empty, "trades", 1, ts("2024-02-10 00:00:00")), files[0]]
    catalog = raw_file_catalog(spark.createDataFrame(files, FILES_SCHEMA))
    found = delivery_changes(spark.createDataFrame(rows, TAPE_SCHEMA), catalog).drop("file_date").collect()
    assert sorted(map(tuple, found), key=lambda r: (second, third, empty).index(r[1])) == [
        (first, second, 1, 1, 1, 2, 2 + 5 - 1),
        (second, third, 0, 3, 0, 1, -14),
        (third, empty, 0, 1, 0, 0, -5),
    ]


def test_only_the_date_and_the_mark_of_a_name_are_ignored(spark):
    names = ["2024-01-02/a-2024-02-05.r3.dbn", "2024-01-02/a-20240205.dbn", "20240102/a-20240205.dbn", "2024-01-02/a-20240205.s1.dbn"]
    found = [r[0] for r in spark.createDataFrame([(n,) for n in names], "path string").select(delivered_name("path")).collect()]
    assert found == [names[1], names[1], names[2], names[3]]
