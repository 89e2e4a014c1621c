import datetime

from segmenta.plans.files import ingest_card_csv
from segmenta.schema import CARD_COLUMNS

SCHEMA = "id bigint, name string, ts timestamp_ntz, score int"
# Made-up rows: padded, doubled-space, quoted and accented names, a null, microsecond timestamps.
ROWS = [
    (1, "  Ana  María ", datetime.datetime(2024, 1, 2, 3, 4, 5, 123456), 7),
    (2, 'He said "hi", then left', datetime.datetime(2024, 1, 2, 3, 4, 5), None),
    (3, None, None, 3),
    (3, None, None, 3),
    (4, "Łukasz Żółć", datetime.datetime(1999, 12, 31, 23, 59, 59, 1), 99),
]


def _card(card_id, name="A. B"):
    row = [card_id, 7, name, 80, "ST", 1, "ITA", 2025, datetime.datetime(2025, 1, 1), datetime.datetime(2025, 1, 2)]
    return tuple(row + [50] * 40)


def _csv_line(row) -> str:
    fields = []
    for v in row:
        if v is None:
            fields.append("")
        elif isinstance(v, datetime.datetime):
            fields.append('"' + v.isoformat(timespec="microseconds") + '"')
        else:
            fields.append('"' + str(v).replace('"', '""') + '"')
    return ",".join(fields)


def test_ingest_quarantines_bad_lines(spark, scratch):
    import os

    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/cards.csv", "w", encoding="utf-8") as fh:
        fh.write(",".join(CARD_COLUMNS) + "\n")
        fh.write(_csv_line(_card(1)) + "\n")
        fh.write(_csv_line(_card(2, ' Zoë "Z" ')) + "\n")
        fh.write("5,7,short line\n")  # made-up malformed line: too few fields
        fh.write(_csv_line((None,) + _card(3)[1:]) + "\n")  # made-up line without a card id
        fh.write(_csv_line(_card(4)).replace('"80"', '"eighty"', 1) + "\n")  # made-up unparsable number
    rows, counts = ingest_card_csv(spark, f"{scratch}/in", f"{scratch}/out")
    assert sorted(r["card_id"] for r in rows.collect()) == [1, 2]
    assert counts.collect()[0].asDict() == {"good": 2, "bad": 3}
    assert rows.columns == CARD_COLUMNS
    assert [r["player_name"] for r in rows.orderBy("card_id").collect()] == ["A. B", ' Zoë "Z" ']
    lines = [r[0] for r in spark.read.text(f"{scratch}/out/quarantine").collect()]
    assert any("short line" in line for line in lines)
