"""Edge-case and empty test datasets. All added rows and corrupted text are synthetic."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from marketlens.sources.schemas import TABLES

_BOUGHT = "2024-02-20 10:00:00"
_PROMISED = "2024-03-08 00:00:00"
_SKEWED_ROW_IDS = range(260)

_DELIVERY_TIMESTAMPS = {
    "edge_minus10": "2024-02-27 00:00:00",
    "edge_minus5": "2024-03-03 00:00:00",
    "edge_zero": "2024-03-08 00:00:00",
    "edge_plus5": "2024-03-13 00:00:00",
    "edge_just_over5": "2024-03-13 00:00:01",
    "edge_plus10": "2024-03-18 00:00:00",
    "clock_change": "2024-03-10 02:30:00",
    "date_only": "2024-03-09",
    "with_t": "2024-03-09T10:00:00",
    "padded": " 2024-03-09 10:00:00",
    "trailing_newline": "2024-03-09 10:00:00\n",
    "fraction": "2024-03-09 10:00:00.5",
    "hour_24": "2024-03-09 24:00:00",
    "second_60": "2024-03-09 23:59:60",
    "no_leap_day": "2023-02-29 10:00:00",
    "blank": "",
}
_COMMENTS = (
    'ÓTIMO, "chegou"\r\nrápido\\ e não\tquebrou',
    "lingüiça ótima época 3dimensões 😀 İstambul Kelvin",
    "que para com",
    "",
    "  bom  ",
    "atraso enorme " * 2000,
)

_EDGE_CASE_ROWS = {
    "market_orders": [
        *(
            (name, "buyer_a", "delivered", _BOUGHT, None, "", ts, _PROMISED)
            for name, ts in _DELIVERY_TIMESTAMPS.items()
        ),
        *(
            (
                f"crowd_{n}",
                "buyer_b",
                "delivered",
                _BOUGHT,
                None,
                None,
                _PROMISED,
                _PROMISED,
            )
            for n in _SKEWED_ROW_IDS
        ),
        (
            "hot",
            "buyer_c",
            "delivered",
            "2024-06-30 23:59:59",
            None,
            None,
            "2024-07-20 12:00:00",
            _PROMISED,
        ),
        (
            "at_cut_off",
            "buyer_a",
            "delivered",
            "2024-07-01 00:00:00",
            None,
            None,
            None,
            None,
        ),
        (
            "no_purchase_time",
            "buyer_c",
            "delivered",
            "soon",
            None,
            None,
            "2024-04-01 00:00:00",
            _PROMISED,
        ),
        ("bare", None, None, None, None, None, None, None),
        (
            "capitalised",
            "nobody",
            "Delivered",
            _BOUGHT,
            None,
            None,
            _PROMISED,
            _PROMISED,
        ),
    ],
    "market_customers": [
        ("buyer_a", "", 99990, "", "SP"),
        ("buyer_b", "person_b", 99991, "são paulo", "sp"),
        ("buyer_c", None, None, None, None),
        *((f"neighbour_{n}", "person_b", 99990, "rio", "RJ") for n in _SKEWED_ROW_IDS),
    ],
    "order_items": [
        *(
            (name, 1, "product_a", "seller_a", 10.01, 0.0)
            for name in _DELIVERY_TIMESTAMPS
        ),
        *(
            (f"crowd_{n}", 1, "product_b", "seller_a", 20.0 + n % 7, 5.0)
            for n in _SKEWED_ROW_IDS
        ),
        ("hot", 3, "product_a", "seller_a", 0.0, 3.0),
        ("hot", 1, None, "seller_z", 0.0, None),
        ("hot", 1, None, "seller_b", None, None),
        ("hot", 2, "product_b", None, 0.0, 1.0),
        ("at_cut_off", 1, None, "seller_a", None, None),
        ("no_purchase_time", 1, "product_c", "seller_a", 5.0, 1.0),
        ("no_such_order", 1, "product_a", "seller_a", 1.0, 1.0),
    ],
    "order_payments": [
        ("hot", 1, None, None, None),
        ("hot", 2, "voucher", 0, 1.5),
        ("hot", 2, "it's ${odd} \\ `too`", 2, 1.5),
        ("hot", 4, "boleto", 1, 1.5),
        ("at_cut_off", 1, "only_in_test", 1, 1.0),
    ],
    "order_reviews": [
        *(
            (f"review_{name}", name, 1 + n % 5, _COMMENTS[n % 6], None)
            for n, name in enumerate(_DELIVERY_TIMESTAMPS)
        ),
        *(
            (
                f"review_{n}",
                f"crowd_{n}",
                3 + n % 3,
                None,
                datetime(2024, 2, 20, 9 + n % 3),
            )
            for n in _SKEWED_ROW_IDS
        ),
        *[("copied", "hot", 1, "pedido atrasado demais", datetime(2024, 7, 21))] * 300,
        ("copied", "hot", 5, None, datetime(2024, 7, 21)),
        ("edited", "hot", None, None, datetime(2024, 7, 21)),
        ("undated", "hot", 4, "gostei bastante", None),
        ("at_alert", "edge_plus10", 2, None, datetime(2024, 3, 13)),
        ("late", "at_cut_off", 2, None, datetime(2024, 7, 9)),
        ("early", "no_purchase_time", 2, None, datetime(2023, 1, 1)),
        ("orphan", "no_such_order", 1, "pedido inexistente", datetime(2024, 1, 1)),
    ],
    "products": [
        ("product_a", "3d_mão-de-obra_ÉPICA", *[1.0] * 7),
        ("product_b", "", *[None] * 7),
        ("product_c", None, *[2.0] * 7),
    ],
    "sellers": [("seller_a", 99991, " santos ", "SP"), ("seller_b", None, None, None)],
    "geolocation": [
        (99990, 10.0, 20.0, "Órla", "SP"),
        (99990, None, 20.0, "orla", None),
        *[(99991, -10.0, -160.0, "antipode", "ZZ")] * 200,
        (99992, None, -0.0, None, None),
        (None, None, None, None, None),
    ],
    "score_log": [
        *[("hot", "forest_v1", 0.5)] * 200,
        *((f"crowd_{n}", "only_zeros", n / 260) for n in _SKEWED_ROW_IDS),
        ("at_cut_off", "only_ones", 1.0),
        ("bare", "never_reviewed", 0.2),
        ("edge_zero", "without_probability", None),
        *(
            (name, "nearly_tied", 0.4 + n * 1e-9)
            for n, name in enumerate(_DELIVERY_TIMESTAMPS)
        ),
    ],
}

SINGLE_REQUEST_BODIES = (
    *(
        None,
        "",
        " ",
        "{}",
        "[]",
        "null",
        '"{}"',
        '[{"is_late": 1}]',
        "{'is_late': 1}",
        '{"is_late": 1,}',
    ),
    *(
        '{"is_late": 1} x',
        '{"is_late": 1}{"is_late": 0}',
        '{"is_late": 1},{"end":0}',
        '{"is_late": 1},{"end":0}]',
    ),
    *(
        '{"is_late": NaN}',
        '{"is_late": 01}',
        '{"is_late": +1}',
        '{"is_late": 1, "note": "cut',
        '{"note": "a\tb"}',
    ),
    *(
        '{"is_late": true}',
        '{"is_late": false}',
        '{"is_late": "true"}',
        '{"is_late": null}',
        '{"is_late": [1]}',
    ),
    *(
        '{"total_price": " -1.5e2 "}',
        '{"total_price": ".5"}',
        '{"total_price": "5."}',
        '{"total_price": "+7"}',
    ),
    *(
        '{"total_price": "1e999"}',
        '{"total_price": 1e999}',
        '{"total_price": "inf"}',
        '{"total_price": "0x10"}',
    ),
    *(
        '{"total_price": "1d"}',
        '{"total_price": "1_0"}',
        '{"total_price": ""}',
        '{"total_price": "\\u0031"}',
    ),
    *(
        '{"is_late": "abc", "is_late": 1}',
        '{"is_late": 1, "is_late": null}',
        '{"is\\u005flate": 1}',
        '{"": 1}',
    ),
    *(
        '{"IS_LATE": "abc"}',
        '{" is_late": "abc"}',
        '{"x": {"is_late": "abc", "is_late": 2}}',
        '\n{"is_late" : 1}\r\n',
    ),
    *(
        '{"payment_type_voucher": "abc"}',
        '{"payment_type_voucher": 1}',
        '{"product_description_length": "abc"}',
    ),
    '{"delivery_delta_days": 123456789012345678901234567890, "total_price": {}, "is_late": "x"}',
    '{"note": "'
    + 'say \\"hi\\" \\\\' * 20000
    + '", "delivery_delta_days": 30, "seller_avg_review": 1}',
)
BATCH_REQUEST_BODIES = (
    *(
        None,
        "{}",
        '{"orders": []}',
        '{"orders": null}',
        '{"orders": {}}',
        '{"orders": "[{}]"}',
        '{"Orders": [{}]}',
    ),
    '{"orders": [{}], "orders": 5}',
    '{"orders": 5, "orders": [{"is_late": "x", "is_late": 1}]}',
    '{"orders": [{}, null, 3, "{}", [], [{}], true, {"is_late": "true"}, {"is_late": true}, {"is_late": 1e999}]}',
    '{"orders": [{"product_description_length": "abc"}, {"seller_state_encoded": null}]}',
    '{"orders": ['
    + ", ".join(f'{{"delivery_delta_days": {n - 30}.25}}' for n in range(101))
    + "]}",
)


def write_edge_case_tables(source_dir: str, output_dir: Path) -> str:
    """Copy the source tables with the edge-case rows appended and return the output directory."""
    api_calls = [("/predict/batch", body) for body in BATCH_REQUEST_BODIES]
    api_calls += [
        (endpoint, body)
        for endpoint in ("/predict", "/form")
        for body in SINGLE_REQUEST_BODIES
    ]
    requests = [
        (10**6 + n, datetime(2024, 3, 10, n % 24, 30), *call)
        for n, call in enumerate(api_calls)
    ]
    extra_rows = _EDGE_CASE_ROWS | {"scoring_requests": requests + requests[::3]}
    for name in TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = [
            dict(zip(table.column_names, row, strict=True))
            for row in extra_rows.get(name, ())
        ]
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_empty_tables(source_dir: str, output_dir: Path) -> str:
    """Write empty copies of the source tables, keeping `saved_models` intact, and return the output directory."""
    for name in TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        pq.write_table(
            table if name == "saved_models" else table.slice(0, 0),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
