"""Small synthetic test tables with deliberately dirty data.

Values are drawn from small pools, so ties, duplicates, nulls and unparsable text occur in every
combination. The data is skewed: one contest, one institute and one candidate each account for at
least a third of the rows.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import math
import random

from hustings.sources.schemas import FILE_SCHEMAS
from tests.building import day

BOM = "\N{BYTE ORDER MARK}"

# The last two sort differently by code point and by UTF-16 code unit.
NAMES = (
    ["Ana"] * 8
    + ["Bo", "Cy", "Di"] * 2
    + [
        *(
            "ana",
            "Ana ",
            "Ána",
            "A\N{COMBINING ACUTE ACCENT}na",
            "Ana / Bo",
            "Élan",
            'Z, "z"',
        ),
        *(
            "",
            None,
            "\N{FULLWIDTH LATIN CAPITAL LETTER Z}",
            "\N{BALLOT BOX WITH BALLOT}",
        ),
    ]
)
ALIASES = {"Ana / Bo": "Ana", "Di": "Bo", "Bo": "Cy", "Élan": "Élan", "unused": "Ana"}
NUMBERS = [
    "10",
    "10.0",
    "20",
    "33.5",
    "50",
    "50",
    "54.5",
    "13.25",
    "0.35",
    "46",
] * 5 + [
    *(" 12 ", "+7", "012.5", "1.25e1", "5.", ".5", "0", "-3", "140"),
    *(
        "12,5",
        "12d",
        "NaN",
        "inf",
        "1e999",
        "0x1p3",
        "12\n",
        "\t4",
        "1.2.3",
        ".",
        "",
        None,
    ),
]
SAMPLE_SIZES = [
    "100",
    "400.0",
    "625",
    "1e3",
    " 900 ",
    "0",
    "-5",
    "0.5",
    "1 002",
    "NaN",
    None,
]
SOURCES = ["Orvanix"] * 4 + ["Kelmétra", "Édravox", "Zed", "orvanix", "", None]
SCENARIOS = (
    ["united centre"] * 5 + ["split centre"] * 2 + ["open field", "own", "", None]
)
DAYS = [day(n) for n in (0, 0, 6, 7, 14, 15, 27, 28, 29, 30, 31, 59, 360, 2000)] + [
    None
]
WAVES = ["W-1", "W-10", "W-101", "w-1", "W 2", "W-3", "W-4", "", None]
AMOUNTS = [
    None,
    None,
    None,
    0.0,
    0.1,
    0.2,
    2.0,
    4.0,
    4.0,
    7.5,
    -1.0,
    math.nan,
    math.inf,
]
FREE_TEXT_VALUES = [
    "plain",
    " padded ",
    'a, "b"',
    "two\nlines",
    "cr\r\nlf",
    "a\n\nb",
    "c:\\",
    "NA",
    "",
    None,
]
TITLES = [
    "Fund schools",
    "fund  SCHOOLS ",
    "Fund\tschools",
    "Tax été",
    "TAX ÉTÉ",
    " ",
    "",
    None,
]
CATEGORIES = ["tax", "tax", "health", "Tax", "", None]
INDICATORS = [
    *(
        "Budget balance 2024",
        "Budget balance 2025",
        "Budget balance 2025",
        "Budget balance 25",
    ),
    *("Budget balance 2026\n", "budget balance 2027", "Debt 2024", None),
]


class _RowGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def row(self, **pools) -> dict:
        values = {name: self.pick(pool) for name, pool in pools.items()}
        return {"contest_id": self.pick([1, 1, 1, 1, 2, 2, 3, 5, -10]), **values}

    def numbered(self, id_column: str, rows: list[dict]) -> list[dict]:
        ids = self.random.sample(range(-(2**40), 2**40), len(rows))
        return [{**row, id_column: row_id} for row, row_id in zip(rows, ids)]

    def fieldwork(self, **pools) -> dict:
        dates = dict.fromkeys(("published_on", "field_start", "field_end"), DAYS)
        shared = {
            "source": SOURCES,
            "sponsor": FREE_TEXT_VALUES,
            "source_url": FREE_TEXT_VALUES,
        }
        return self.row(**dates, **shared, entity=NAMES, score=NUMBERS, **pools)

    def observation(self) -> dict:
        return self.fieldwork(
            wave_id=WAVES,
            scenario_id=["H1"] * 8 + [f"H{n}" for n in range(2, 20)] + ["", None],
            scenario=SCENARIOS,
            sample_size=SAMPLE_SIZES,
            coverage=["full", "full", "partial", None],
        )

    def tidy_waves(self) -> list[dict]:
        """Generate small waves with totals around 100, many of them exact or near duplicates."""
        rows = []
        for index in range(60):
            wave = {**self.observation(), "contest_id": 7, "source": "Zed"}
            wave |= {"wave_id": f"T-{index}", "scenario_id": f"T-{index}"}
            wave |= {"field_end": self.pick([day(0), day(30), day(31), None])}
            wave |= {"scenario": self.pick(["own", None])}
            other_score = self.pick(["49.4", "49.5", "50", "50.0", "50.5", "50.6"])
            rows += [{**wave, "entity": "Ana", "score": "50"}] * self.pick([1, 1, 1, 2])
            rows += [
                {
                    **wave,
                    "entity": self.pick(["own", "own", None]),
                    "score": other_score,
                }
            ]
        return rows

    def update(self) -> dict:
        issued_at = dt.datetime(
            2025, 3, 30, 2, 30, self.pick([0, 1, 2]), self.pick([0, 1])
        )
        withdrawn = self.pick([True, False, False, None])
        return {**self.observation(), "issued_at": issued_at, "withdrawn": withdrawn}

    def duel(self) -> dict:
        return self.fieldwork(
            duel_id=[f"D{n}" for n in range(90)] + ["D0"] * 10 + ["", None],
            duel=["Ana vs Bo"] * 3 + ["Bo vs Ana", "Cy vs Di", "", None],
            sample_size=[400] * 6 + [900, 0, None],
            undecided_pct=[20.5] * 6 + [math.nan, math.inf, None],
        )

    def measure(self) -> dict:
        free_text = {field.name: FREE_TEXT_VALUES for field in FILE_SCHEMAS["measures"]}
        amounts = dict.fromkeys(
            ("amount_announced", "amount_low", "amount_high"), AMOUNTS
        )
        labels = {
            "entity": NAMES,
            "measure": TITLES,
            "category": CATEGORIES,
            "party": ["Red", "Blue", "unknown", None],
            "budget_direction": [
                "spending",
                "revenue",
                "forgone revenue",
                "undetermined",
                None,
            ],
            "horizon": ["2030", " +12 ", "9223372036854775808", "NaN", None],
            "confidence": ["true", "FALSE", "True", "NaN", None],
        }
        return self.row(**(free_text | amounts | labels))

    def indicator(self) -> dict:
        values = AMOUNTS + [-131.149, 2200.0, 13.25]
        units = ["bn", "bn", "bn", "%", "bn ", "", None]
        return self.row(
            indicator=INDICATORS,
            value=values,
            unit=units,
            source=FREE_TEXT_VALUES,
            source_url=FREE_TEXT_VALUES,
        )

    def change(self) -> dict:
        notes = [
            "Added W-101.",
            "(W-3)",
            "W-10x",
            "éW-4é",
            "W 2",
            "T-1,T-2",
        ] + FREE_TEXT_VALUES * 3
        return self.row(changed_on=DAYS, kind=FREE_TEXT_VALUES, description=notes)

    def setting(self) -> dict:
        def make_list_pool(pool: list) -> list:
            return [
                None,
                None,
                [],
                *(self.random.choices(pool, k=k) for k in (1, 3, 6, 9)),
            ]

        return self.row(
            scenario=SCENARIOS + ["stale"],
            sources=make_list_pool(SOURCES),
            sigma=[None, 0.5, 1.3, 4.0, 0.0, 9.0, math.nan],
            draws=[None, 0, 5000, 100_000],
            focus_entity=NAMES + [None] * 15,
            entities=make_list_pool(NAMES),
            categories=make_list_pool(CATEGORIES),
        )

    def csv_file(self) -> dict:
        row_factories = {
            "observations": self.observation,
            "duels": lambda: {
                **self.duel(),
                "sample_size": self.pick(SAMPLE_SIZES + ["-7.9", "1e30"]),
            },
            "measures": self.measure,
            "indicators": self.indicator,
            "changes": self.change,
        }
        kind = self.pick([*row_factories, "observations", "observations"])
        header = [
            name for name in FILE_SCHEMAS[kind].names if self.random.random() > 0.03
        ]
        header += self.pick([[], [], ["extra, column"]])
        self.random.shuffle(header)
        buffer = io.StringIO()
        line_ending = self.pick(["\n", "\r\n"])
        quoting = self.pick([csv.QUOTE_MINIMAL] * 3 + [csv.QUOTE_ALL])
        writer = csv.writer(buffer, lineterminator=line_ending, quoting=quoting)
        buffer.write(self.pick([BOM, BOM, "", BOM + line_ending]))
        writer.writerow(header)
        for _ in range(self.pick([0, 1, 3, 12, 25])):
            values = row_factories[kind]()
            record = [values.get(name) for name in header]
            writer.writerow(
                self.pick([record] * 8 + [record[:2], [*record, ""], [""], [" "], []])
            )
        content = buffer.getvalue().removesuffix(self.pick(["", line_ending]))
        content_pool = [content] * 20 + [None, "", BOM, "\r\n\n"]
        return self.row(kind=[kind] * 15 + ["Duels"], content=content_pool)


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _RowGenerator(seed)

    def generate_rows(
        make_row, count: int, id_column: str = "row_id", extra_rows=()
    ) -> list[dict]:
        rows = [make_row() for _ in range(count)]
        return generator.numbered(id_column, [*rows, *rows[: count // 10], *extra_rows])

    updates = generate_rows(generator.update, 150, "update_id")
    return {
        "observations": generate_rows(
            generator.observation, 700, extra_rows=generator.tidy_waves()
        ),
        "observation_updates": updates + updates[:30],
        "duels": generate_rows(generator.duel, 600),
        "policy_measures": generate_rows(generator.measure, 250),
        "macro_indicators": generate_rows(generator.indicator, 60),
        "change_log": generate_rows(generator.change, 70),
        "csv_files": generate_rows(generator.csv_file, 90, "file_id"),
        "view_settings": generate_rows(generator.setting, 60, "setting_id"),
        "entity_aliases": [
            {"label": alias, "entity_norm": canonical}
            for alias, canonical in ALIASES.items()
        ],
    }
