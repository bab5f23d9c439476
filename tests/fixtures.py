"""Small hand-built inputs. All values are made up for the tests."""

import datetime as dt

from seriesforge import schemas

D = dt.date


def envelope_rows():
    """Landed fetches covering a revision, a null copy, a bad value and date, a missing month, a
    tie between +25 and -25, an empty answer, zero and negative denominators, a one-month series
    and an unlisted series."""
    def p(*pairs):
        return [{"date_text": a, "value_text": b} for a, b in pairs]

    return [
        (1, "11", D(2024, 2, 1), "TEST", 3, p(("30/01/2024", "10.0"), ("31/01/2024", "12.0"), ("01/02/2024", "13.0"))),
        (
            2,
            "11",
            D(2024, 4, 2),
            "TEST",
            6,
            p(
                ("30/01/2024", ""),
                ("31/01/2024", "12.0"),
                ("01/02/2024", "14.0"),
                ("02/02/2024", "abc"),
                ("31/02/2024", "9.0"),
                ("01/04/2024", "7.0"),
            ),
        ),
        (3, "1", D(2024, 4, 2), "TEST", 3, p(("15/01/2024", "4.0"), ("15/02/2024", "5.0"), ("15/03/2024", "3.75"))),
        (4, "433", D(2024, 2, 1), "TEST", 0, []),
        (5, "433", D(2024, 3, 31), "TEST", 3, p(("01/01/2024", "0.00"), ("01/02/2024", "-0.20"), ("01/03/2024", "0.10"))),
        (6, "7", D(2024, 4, 2), "TEST", 1, p(("01/04/2024", "1.5"))),
    ]


def envelopes(spark, rows=None):
    data = [r + (dt.datetime(2024, 4, 30, 12, 0, 0),) for r in (rows or envelope_rows())]
    return spark.createDataFrame(data, schemas.BRONZE_ENVELOPES)


def catalog(spark):
    rows = [("11", "Taxa 11", "% a.a."), ("1", "Câmbio 1", None), ("433", "Índice 433", "%"), ("99", "Sem dados 99", "R$")]
    return spark.createDataFrame(rows, schemas.SERIES_CATALOG)
