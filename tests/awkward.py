"""A small edge-case dataset, far dirtier than real data. All of it, including the corruption, is synthetic."""

import json
import math
import random
from datetime import date, datetime, timedelta

import pyarrow as pa

from tests.support import make_arrow_table, make_claim, to_parquet_bytes, sha256

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "p01",
    "P01 ",
    "\\N",
    "a\tb",
    "a\nb\r",
    '"q"',
    "\\n",
    "\ufeffx",
    "～",
    "😀" * 10,
    "L" * 11,
]
EDGE_CASE_MONTHS = [
    None,
    "",
    "2021-13",
    "12/2021",
    "2022-01\n",
    "２０２２-01",
    "2022-01-01 00:00:00",
    "2022-00",
]
EDGE_CASE_PAYMENTS = [
    None,
    0.0,
    -0.0,
    -40.25,
    1.005,
    2.675,
    -1.005,
    0.004,
    math.nan,
    math.inf,
    1e300,
    1e16,
    2.5e13,
]
PROVIDERS = [f"P{number:02d}" for number in range(40)]
CODES = [f"C{number}" for number in range(9)]
MONTHS = [
    f"{year}-{month:02d}" for year in (2021, 2022, 2023) for month in range(1, 13)
]


def make_edge_case_tables(seed=7):
    rng = random.Random(seed)
    claims = _make_claims(rng)
    files, manifest = make_landing_area(claims)
    return {
        "provider_claims": claims,
        "claim_feed": _make_feed(rng, claims),
        "copy_lines": list(enumerate(_make_tsv_lines())),
        "landing_files": list(files.items()),
        "file_manifest": manifest,
        "run_records": [
            (run_id, run_id % 4, run_id % 3, text)
            for run_id, text in enumerate(_make_run_documents(rng))
        ],
        "load_batches": _make_ledger(rng),
        "review_outcomes": [
            (
                number,
                rng.choice([*PROVIDERS, None]),
                date(2025, 1, 1),
                rng.choice([0, 0, 1, None]),
            )
            for number in range(50)
        ],
        "watchlist": [
            (number, rng.choice([1, 1, 2, None]), npi)
            for number, npi in enumerate(
                [*PROVIDERS[::4], "P00", "P00", None, "", " ", "nobody", "late"]
            )
        ],
        "lookup_requests": [
            (
                number,
                kind,
                value,
                rng.choice([None, None, "2022-03"]),
                rng.choice([None, None, "2022-01", "2023"]),
            )
            for number, (kind, value) in enumerate(
                (kind, value)
                for kind in ("billing", "servicing", "procedure", "Billing", None)
                for value in ("P00", "P00", "P07", "C1", "", " ", None)
            )
        ],
        "procedure_catalog": [
            ("C1", "dental", " Molar \trepair, brief. see notes"),
            ("C2", None, None),
            ("C3", None, ""),
        ],
        "review_glossary": [
            (1, "Costly", "peer_price_outliers"),
            (2, None, "billing_spikes"),
            (3, "odd", None),
        ],
        "review_questions": list(
            enumerate(["Who does molar repair?", "c2", None, "", " ?! "])
        ),
    }


def make_landing_area(claims):
    """Return file contents by path and a checksum manifest. Files with ``good`` in their name are valid to load."""
    table = make_arrow_table(claims[:25])
    valid_parquet = to_parquet_bytes(table, row_group_size=4)
    uppercase_table = table.rename_columns(
        [name.upper() for name in table.column_names]
    )
    files = {
        "r1/good plain%20[1].parquet": valid_parquet,
        "r1/good-copy.parquet": valid_parquet,
        "r1/deep/_good-upper.bin": to_parquet_bytes(
            uppercase_table.select(uppercase_table.column_names[::-1])
        ),
        "r2/good-extra.parquet": to_parquet_bytes(
            table.append_column("note", pa.array([[1]] * 25)).slice(20)
        ),
        "good-no-rows.parquet": to_parquet_bytes(table.slice(0, 0)),
        "r2/lacking.parquet": to_parquet_bytes(table.drop_columns("hcpcs_code")),
        "r2/mistyped.parquet": to_parquet_bytes(
            table.set_column(5, "total_claims", table[5].cast(pa.int32()))
        ),
        "r2/twice.parquet": to_parquet_bytes(
            table.append_column("HCPCS_CODE", table["hcpcs_code"])
        ),
        "r2/damaged.parquet": valid_parquet[:4] + b"\xff" * 40 + valid_parquet[44:],
        "r2/cut.parquet": valid_parquet[:-9],
        "r2/empty.parquet": b"",
        "r2/note.txt": b"not a table",
        "r3/changed.parquet": valid_parquet,
        "r3/unlisted.parquet.partial": valid_parquet,
    }
    checksums = {
        path: sha256(content)
        for path, content in files.items()
        if "unlisted" not in path
    }
    return files, list(
        (
            checksums
            | {
                "r3/changed.parquet": sha256(b"other"),
                "r3/missing.parquet": sha256(b""),
            }
        ).items()
    )


def _maybe_edge_case(rng, value, edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.07 else value


def _make_random_claim(rng):
    billing_index = 0 if rng.random() < 0.33 else rng.randrange(len(PROVIDERS))
    servicing_index = (
        billing_index + rng.choice([0, 1, 2, 3, -1, -3] if billing_index else range(30))
    ) % len(PROVIDERS)
    claim_count = rng.randint(5, 40)
    return make_claim(
        _maybe_edge_case(rng, PROVIDERS[billing_index], EDGE_CASE_TEXTS),
        _maybe_edge_case(rng, PROVIDERS[servicing_index], EDGE_CASE_TEXTS),
        _maybe_edge_case(
            rng, rng.choice(CODES[: 2 + (billing_index + 7) % 8]), EDGE_CASE_TEXTS
        ),
        _maybe_edge_case(
            rng, rng.choice(MONTHS[billing_index // 2 :]), EDGE_CASE_MONTHS
        ),
        _maybe_edge_case(
            rng, 1 if billing_index == 5 else rng.randint(5, 20), [None, 0, -3]
        ),
        _maybe_edge_case(rng, claim_count, [None, 0, -3]),
        _maybe_edge_case(
            rng,
            claim_count
            * rng.randint(900, 1100)
            * (9 if billing_index == 6 else 1)
            / 100,
            EDGE_CASE_PAYMENTS[:-1],
        ),
    )


def _make_claims(rng):
    rows = [_make_random_claim(rng) for _ in range(2500)]
    rows += rng.sample(rows, 60) + [
        (*row[:4], 1, 2, 3.0) for row in rng.sample(rows, 30)
    ]
    rows += [
        make_claim("late", servicer, "C8", month, paid=77.7)
        for month in MONTHS[20:25] + MONTHS[26:30]
        for servicer in (None, "")
    ]
    rows += [make_claim("rich", "rich", "C7", paid=9e15)] * 12 + [
        make_claim("rich", "rich", "C7", paid=EDGE_CASE_PAYMENTS[-1])
    ]
    rows += [
        make_claim(a, b, "ring", "no month")
        for a in PROVIDERS[:7]
        for b in PROVIDERS[:7]
        if rng.random() < 0.45
    ]
    rng.shuffle(rows)
    return rows


def _make_feed(rng, claims):
    keys = [row[:4] for row in rng.sample(claims, 60)] + [
        _make_random_claim(rng)[:4] for _ in range(60)
    ]
    rows = [
        (*rng.choice(keys), *_make_random_claim(rng)[4:]) for _ in range(250)
    ] + rng.sample(claims, 20)
    rows += [
        make_claim(
            rng.choice([*PROVIDERS, "new"]), rng.choice(PROVIDERS), "C-new", "2025-01"
        )
        for _ in range(60)
    ]
    ids = rng.sample(range(10_000), len(rows))
    records = [
        (id_, datetime(2025, 3, 28) + timedelta(hours=6 * rng.randrange(30)), *row)
        for id_, row in zip(ids, rows)
    ]
    records += rng.sample(records, 50)
    rng.shuffle(records)
    return records


def _make_tsv_lines():
    numbers = [
        "12",
        "+7",
        "-0",
        "007",
        "12.0",
        " 1",
        "1\n",
        "",
        "\\N",
        "１",
        "1e3",
        ".5",
        "5.",
        ".",
        "1e999",
        "NaN",
        "3,50",
        "1d",
    ]
    numbers += [str(2**63 - 1), str(2**63), str(-(2**63)), "0" * 30 + "5"]
    lines = ["", "\t" * 5, "\t" * 6, "\t" * 7, "\t".join(["\\N"] * 7)]
    lines += [f"A\tB\tC\tD\t1\t{text}\t2.5" for text in numbers] + [
        f"A\tB\tC\tD\t1\t2\t{text}" for text in numbers
    ]
    return lines + [
        f"{text}\t\tC\tD\t1\t{count}\t3"
        for text in EDGE_CASE_TEXTS[1:]
        for count in ("2", "x")
    ]


def _make_run_documents(rng):
    field_values = {
        "name": ["Rows", "Rows", "Rows", "Graph β", "", 5, None],
        "wall_time_seconds": [0.25, 0.35, 2.5, 8, 1234.55, 0, -1.5, "3", True, None],
        "cpu_user_seconds": [0.05, 0.15, 2.675, [1]],
        "peak_memory_mb": [250.5, 251.5, {}],
        "disk_bytes": [262_144, 786_432, 2**40, "9", 1.5],
        "row_count": [5, 1_234_567, -4200, 0, 30, "12", False],
        "error": [None, None, None, "", " ", "Boom: é", 0],
        "unknown": [{"name": "inner"}],
        "metadata": [
            None,
            "text",
            {"timings": [1, 2]},
            {
                "timings": {
                    "populate_providers_seconds": 1.25,
                    "populate_billed_for_seconds": 2,
                    "etl_overhead_seconds": 99,
                }
            },
            {
                "timings": {
                    "Populate_Providers_Seconds": 4.5,
                    "populate_procedures_seconds": "7",
                    "a.b": 1e-3,
                    "x": None,
                }
            },
        ],
    }
    documents = [
        {
            name: rng.choice(options)
            for name, options in field_values.items()
            if rng.random() < 0.9
        }
        for _ in range(120)
    ]
    texts = [
        json.dumps(
            document, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5
        )
        for document in documents
    ]
    return texts + [
        "",
        "null",
        "[]",
        '[{"name": "a"}]',
        '{"name": "a"} x',
        '{"name": "a"}, {}',
        "{'name': 'a'}",
        '{"name": "a", ',
    ]


def _make_ledger(rng):
    entries = []
    for run_id in range(0, 150, 3):
        batch_count = 60 if run_id == 9 else rng.randint(1, 5)
        total_rows = rng.choice([batch_count * 10] * 3 + [0, 8000])
        fault_rate = rng.choice([0, 0.3])
        for batch_no in range(1, batch_count + 1):
            seconds = rng.choice([None, 0.0, 0.05, 0.1, 0.25, 4.0])
            if rng.random() >= fault_rate:
                entries.append(
                    (
                        run_id,
                        batch_no,
                        10,
                        seconds,
                        total_rows,
                        rng.random() < fault_rate / 2,
                        datetime(2025, 3, 9, 2, rng.randrange(60)),
                    )
                )
    entries += rng.sample(entries, 25)
    rng.shuffle(entries)
    return entries
