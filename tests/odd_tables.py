"""Edge-case input tables for the tests. All values are synthetic, and the malformed ones are intentional."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tabrisk.sellers import ANSWER_COLUMNS, FEATURES, FILE_LAYOUT

_TEXT = pa.string()
_LONG = pa.int64()
_TIME = pa.timestamp("us")
_FORM_COLUMN_TYPES = dict.fromkeys(FEATURES.names, _TEXT)

SCHEMAS = {
    "survey_records": {
        "record_id": _LONG,
        "municipio_id": _LONG,
        **dict.fromkeys(ANSWER_COLUMNS, _TEXT),
    },
    "survey_files": {
        "file_id": _LONG,
        "municipio_id": _LONG,
        "file_name": _TEXT,
        "delivered_at": _TIME,
        "content": pa.binary(),
    },
    "form_requests": {
        "request_id": _LONG,
        "submitted_at": _TIME,
        "municipio_id": _LONG,
        **_FORM_COLUMN_TYPES,
    },
    "prediction_log": {
        "logged_at": _TIME,
        **_FORM_COLUMN_TYPES,
        "detalle_del_producto": _TEXT,
        "nivel_vulnerabilidad": _TEXT,
    },
    "reviewed_cases": {
        "case_id": _LONG,
        "municipio_id": _LONG,
        **_FORM_COLUMN_TYPES,
        **dict.fromkeys(FEATURES.flags, pa.int32()),
        "edad": pa.float64(),
        "nivel": _TEXT,
        "nivel_tres": _TEXT,
    },
    "model_bundles": {
        "bundle_name": _TEXT,
        "saved_at": _TIME,
        "features": pa.list_(_TEXT),
        "weights": pa.list_(pa.float64()),
        "intercept": pa.float64(),
        "scaler": pa.struct({"mean": pa.float64(), "std": pa.float64()}),
        "encoders": pa.list_(pa.struct({"field": _TEXT, "classes": pa.list_(_TEXT)})),
    },
    "municipalities": {"municipio_id": _LONG, "municipio": _TEXT, "provincia": _TEXT},
    "advice_lists": {"display_class": _TEXT, "actions": pa.list_(_TEXT)},
    "saved_searches": {
        "search_id": _LONG,
        "search_text": _TEXT,
        "order_column": _TEXT,
        "descending": pa.bool_(),
        "page_size": pa.int32(),
        "page_no": pa.int32(),
    },
}

INJECTION_STRING = "O'NEIL \\ ${env:HOME} `x` %_"
_MISSING_VALUES = [None, "", " ", "\u00a0", "NA", "null", " NA ", "#N/A N/A", "NAN"]
_SAMPLE_VALUES = {
    "mes_de_radicacion": [
        "MARZO",
        "MARZO",
        " ENERO\t",
        "Marzo",
        "DICIEMBRE",
        "SETIEMBRE",
    ],
    "genero": [
        "FEMENINO",
        "f",
        " Mujer\u00a0",
        "MASCULINO",
        "hombre\t",
        "MASCULIN",
        "OTRO",
    ],
    "edad": [
        *(
            "23",
            "35",
            "41",
            "47",
            "60",
            "61",
            "061",
            "+45",
            " 72\u3000",
            "60.0",
            "60.5",
            "60.25",
            ".5",
            "5.",
            "1e2",
        ),
        *(
            "-4",
            "1971",
            "29d",
            "52,5",
            "inf",
            "1e999",
            "0x1F",
            "٤٥",
            "45\n",
            "12345678901",
        ),
    ],
    "nacionalidad": [
        "COLOMBIANO",
        "colombiana ",
        "COLOMBIANA",
        "Venezolano",
        "OTRA",
        "PERÚ",
        "PERU\u0301",
        INJECTION_STRING,
    ],
    "producto_que_vende": [
        "ropa",
        "Prendas de vestir",
        "PRENDAS_DE_VESTIR",
        "OTROS",
        "piña",
        "🍍",
        "\uffee",
        INJECTION_STRING,
    ],
    "detalle_del_producto": [
        *("TAMALES, tinto", "tamales; ají", '12" PLATES', '"fresh"', '"', "a\tb"),
        *(
            "one\ntwo",
            "one\r\n\r\ntwo\r\n",
            "bare\rreturn",
            'x\n"y",\n;"z',
            "tamales " * 40,
        ),
    ],
}
_FLAG_VALUES = [
    "NO",
    "NO",
    "no",
    "false",
    "0",
    "Falso ",
    "SI",
    " sí",
    "SI\u0301",
    "True",
    "1",
    "1.0",
    "X",
]
_MUNICIPALITY_IDS = [1, 1, 1, 1, 2, 2, 3, -7, 2**62]


def _cell(rng: random.Random, column: str, missing_rate: float = 0.15) -> str | None:
    if rng.random() < missing_rate:
        return rng.choice(_MISSING_VALUES)
    if column in ("nacionalidad", "producto_que_vende") and rng.random() < 0.15:
        return f"rare {rng.randrange(20)}"
    return rng.choice(_SAMPLE_VALUES.get(column, _FLAG_VALUES))


def _random_timestamp(rng: random.Random) -> datetime:
    return datetime(2025, 3, 30) + timedelta(
        days=rng.randrange(4), microseconds=rng.choice([-1, 0, 1])
    )


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Duplicate random rows, repeat the first row enough to create a hot key, and shuffle the result."""
    rows = rows + rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 4)
    return rng.sample(rows, len(rows))


def _assign_ids(rng: random.Random, rows: list[dict], id_column: str) -> list[dict]:
    ids = [
        -(2**63),
        2**63 - 1,
        2**63 - 2,
        0,
        *rng.sample(range(1, 10 * len(rows) + 1), len(rows)),
    ]
    return [{**row, id_column: row_id} for row, row_id in zip(rows, ids)]


def make_delimited_file(
    rng: random.Random, n_records: int, allow_malformed: bool = True
) -> bytes:
    """Generate a CSV file in a random dialect. With ``allow_malformed``, it may be truncated or have a record with too many fields."""
    sep = rng.choice(",;\t,;\t|" if allow_malformed else ",;\t")
    headers = rng.sample(
        [*FILE_LAYOUT.headers, "BARRIO", "barrio", "A;B,C", ""],
        rng.choice([1, 12, 20, 22]),
    )

    def quote_field(value: str) -> str:
        needs_quotes = value.startswith('"') or any(
            char in value for char in (sep, "\n")
        )
        return (
            '"' + value.replace('"', '""') + rng.choice(['"'] * 9 + ['" tail"'])
            if needs_quotes or rng.random() < 0.1
            else value
        )

    def make_field(header: str) -> str:
        column = FILE_LAYOUT.headers.get(header, header)
        special_values = {
            "n": ["1", "2", "3", " 4", "+5", "x", ""],
            "BARRIO": ["TRUE", "false"],
            "barrio": ["7", "-8"],
        }
        return (
            rng.choice(special_values[column])
            if column in special_values
            else _cell(rng, column) or ""
        )

    lines = [
        [
            rng.choice([header, f" {header.replace('_', ' ').lower()} "])
            for header in headers
        ]
    ]
    for _ in range(n_records):
        lines.append(
            [make_field(header) for header in headers][
                : rng.choice([None] * 8 + [0, 3])
            ]
        )
    if allow_malformed and rng.random() < 0.1:
        lines.append([""] * (len(headers) + 1))
    text = rng.choice(["", "", "\r\n\n"]) + "".join(
        sep.join(map(quote_field, line)) + rng.choice(["\n", "\r\n"]) for line in lines
    )
    text = rng.choice(
        [text, text.removesuffix("\n").removesuffix("\r")] * 4
        + [text + '"cut off'] * allow_malformed
    )
    return text.encode(rng.choice(["utf-8", "utf-8-sig", "latin1"]), errors="replace")


def make_bundle_row(name: str, **overrides) -> dict:
    classes = {
        "genero": ["FEMENINO", "MASCULINO"],
        "nacionalidad": ["COLOMBIANA", "OTRA", "PERÚ", "VENEZOLANA"],
        "producto_que_vende": ["", INJECTION_STRING.upper(), "OTROS", "PIÑA", "ROPA"],
        "nivel": ["Alto", "Bajo"],
    }
    return {
        "bundle_name": name,
        "saved_at": datetime(2025, 1, 1),
        "features": FEATURES.names,
        "weights": [
            0.2113,
            -0.4171,
            -1.3007,
            0.1093,
            0.0571,
            -1.7219,
            -1.9031,
            1.3007,
            0.0,
            0.4523,
            -0.6637,
        ],
        "intercept": 0.7,
        "scaler": {"mean": 45.5, "std": 13.25},
        "encoders": [
            {"field": field, "classes": values} for field, values in classes.items()
        ],
        **overrides,
    }


def make_case_rows(rng: random.Random, size: int) -> list[dict]:
    edge_case_ages = [None, float("nan"), float("inf"), 0.0, -3.0, 150.0, 40.0, 40.0]
    cases = [
        {
            "municipio_id": rng.choice([*_MUNICIPALITY_IDS, 100 + rng.randrange(12)]),
            **{name: _cell(rng, name) for name in FEATURES.categories},
            **{flag: rng.choice([0, 0, 0, 0, 1, None]) for flag in FEATURES.flags},
            "edad": (
                rng.choice(edge_case_ages) if rng.random() < 0.2 else rng.gauss(45, 10)
            ),
            "nivel": (
                rng.choice(["Alto"] * 3 + ["Bajo"] * 12 + ["alto", None])
                if i
                else "Alto"
            ),
            "nivel_tres": rng.choice(["Alto", "Medio", "Bajo", "Bajo", " Bajo", None]),
        }
        for i in range(size)
    ]
    return _assign_ids(rng, _with_duplicates(rng, cases), "case_id")


def make_tables(seed: int, size: int = 300) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    records = [
        {
            "municipio_id": rng.choice([*_MUNICIPALITY_IDS, 100 + rng.randrange(20)]),
            **{name: _cell(rng, name, missing_rate) for name in ANSWER_COLUMNS},
        }
        for missing_rate in rng.choices([0.15, 0.7], [9, 1], k=size)
    ]
    contents = [
        make_delimited_file(rng, rng.choice([0, 1, 8, 30])) for _ in range(size // 4)
    ]
    contents += [
        b"",
        b"\xef\xbb\xbf",
        b"\n\n",
        b'EDAD,"GENERO',
        b"N\n \n\r",
        b"\xef\xbb\xbfN;EDAD\n1;\xff",
    ] * bool(size)
    files = [
        {
            "municipio_id": rng.choice([*_MUNICIPALITY_IDS, *range(100, 112)]),
            "file_name": rng.choice(
                [
                    "a.csv",
                    "b.csv",
                    "B.csv",
                    "ñ.csv",
                    "a.csv",
                    "b.csv",
                    "A.CSV",
                    "notes.txt",
                ]
            ),
            "delivered_at": _random_timestamp(rng),
            "content": content,
        }
        for content in contents
    ]
    requests = [
        {
            "submitted_at": _random_timestamp(rng),
            "municipio_id": rng.choice([*_MUNICIPALITY_IDS, None]),
            **{name: _cell(rng, name) for name in FEATURES.names},
            **{
                flag: rng.choice([None] * 9 + ["on", "off", ""])
                for flag in FEATURES.flags
            },
            **(
                {"edad": rng.choice([str(2**63), str(2**63 - 1), str(-(2**63))])}
                if rng.random() < 0.03
                else {}
            ),
        }
        for _ in range(size)
    ]
    log_entries = [
        {
            "logged_at": rng.choice(
                [None, _random_timestamp(rng), _random_timestamp(rng)]
            ),
            **{
                name: _cell(rng, name)
                for name in (*FEATURES.names, "detalle_del_producto")
            },
            "nivel_vulnerabilidad": rng.choice(
                ["Alto", " bajo", "Vulnerable", "NO VULNERABLE\t", "Medio", None]
            ),
        }
        for _ in range(size)
    ]
    log_entries += [
        {**entry, "logged_at": datetime(2025, 1, 1, 0, 0, 0, microsecond)}
        for entry in log_entries[:1]
        for microsecond in (1, 2)
    ]
    searches = [
        {
            "search_id": i,
            "search_text": rng.choice(
                [
                    None,
                    " ",
                    "TAMALES\u00a0marzo",
                    "PIÑA",
                    "%_",
                    "${env:home} o'neil",
                    "null",
                    "7 a",
                    "zzz",
                ]
            ),
            "order_column": rng.choice(
                [*ANSWER_COLUMNS[:7], "record_id", "EDAD", None]
            ),
            "descending": rng.choice([True, False, None]),
            "page_size": rng.choice([None, 0, 10, 20, 25, 100]),
            "page_no": rng.choice([None, -1, 1, 1, 2, 3, 2**31 - 1]),
        }
        for i in range(45)
    ]
    return {
        "survey_records": _assign_ids(rng, _with_duplicates(rng, records), "record_id"),
        "survey_files": _assign_ids(rng, files, "file_id"),
        "form_requests": _with_duplicates(
            rng, _assign_ids(rng, requests, "request_id")
        ),
        "prediction_log": _with_duplicates(rng, log_entries),
        "reviewed_cases": make_case_rows(rng, size),
        "model_bundles": [
            make_bundle_row("current"),
            make_bundle_row(
                "../Other name",
                features=["estrato", "edad", "genero"],
                weights=[9.0, -0.5, 0.25],
            ),
            make_bundle_row(
                "flat",
                weights=[0.0] * 11,
                intercept=0.0,
                scaler={"mean": 0.0, "std": 0.0},
            ),
            make_bundle_row("no_features", features=[], weights=[]),
            make_bundle_row(
                "no_level_encoder", encoders=make_bundle_row("")["encoders"][:3]
            ),
            make_bundle_row(
                "null_class",
                encoders=[
                    *make_bundle_row("")["encoders"],
                    {"field": "x", "classes": [None]},
                ],
            ),
            make_bundle_row("few_weights", weights=[1.0]),
            make_bundle_row("null_weight", weights=[None] * 11),
            make_bundle_row(
                "infinite_scaler", scaler={"mean": 1.0, "std": float("inf")}
            ),
        ],
        "municipalities": [
            {
                "municipio_id": municipality_id,
                "municipio": "Villa",
                "provincia": province,
            }
            for municipality_id, province in [
                (1, "Norte"),
                (2, "Norte"),
                (3, None),
                (100, "Sur"),
                (999, "Este"),
            ]
        ],
        "advice_lists": [
            {"display_class": "Vulnerable", "actions": ["visit", "call", "call", None]},
            {"display_class": "No Vulnerable", "actions": []},
        ],
        "saved_searches": searches,
    }


def write(data_dir: Path, **tables: list[dict]) -> str:
    """Append a Parquet part file to each named table and return the data directory."""
    for name, rows in tables.items():
        table_dir = Path(data_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name])), part_path)
    return str(data_dir)
