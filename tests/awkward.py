"""Small input tables dominated by edge cases: ties, nulls, duplicates and unusual strings.

All phone numbers, names and texts are synthetic, and many lines are intentionally malformed.
"""

import datetime
from random import Random

MINUTE = 60_000
# 2024-02-25 00:00 UTC, so that the log spans the end of February in a leap year.
LOG_START = 1_708_819_200_000

# The last two strings sort in opposite order by UTF-16 code units and by UTF-8 bytes.
EDGE_CASE_STRINGS = [
    "",
    " ",
    "\\N",
    "a",
    "A",
    "a ",
    "é",
    "e\u0301",
    "it's",
    "学生",
    "\uffee",
    "😀",
]
INVALID_INTEGERS = [
    "",
    "-",
    "1.5",
    "1_2",
    "1e3",
    " 12",
    "12 ",
    "１２",
    "12\u0085",
    "9" * 19,
    "x",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    return {
        "flow_log": _generate_flow_log(rng),
        **_generate_rating_tables(rng),
        **_generate_cell_tables(rng),
        **_generate_text_tables(rng),
    }


def _maybe_edge_case(rng: Random, value, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.06 else value


def _generate_flow_log(rng: Random) -> list[tuple]:
    def generate_metric() -> str:
        typical_values = [
            "0",
            "0",
            "5",
            "-5",
            "+7",
            "007",
            "0" * 30 + "1",
            "900",
            "40000",
        ]
        large_values = [
            "10000000",
            "-10000000",
            "20000000",
            "3000000000",
            "-3000000000",
        ]
        return _maybe_edge_case(
            rng,
            _maybe_edge_case(rng, rng.choice(typical_values), *large_values),
            *INVALID_INTEGERS,
        )

    def generate_line() -> str:
        minutes = 1440 * rng.randrange(11) + rng.choice(
            [0, 5, 30, 60, 90, 359, 360, 1439]
        )
        millis = LOG_START + minutes * MINUTE + rng.choice([0, 0, 0, 1, -1])
        fields = [
            _maybe_edge_case(
                rng, str(millis), "", str(millis // 1000), f"+{millis}", "0" * 13
            ),
            rng.choice([*EDGE_CASE_STRINGS, "100", "0100", "+100", *["gateway"] * 8]),
            rng.choice(["", f"D{rng.randrange(9000)}"]),
            rng.choice(["", "ST1", "ST1", "ST2", "st2"]),
            rng.choice(["", "a.test", "A.TEST", "É.test", "é.TEST"]),
            rng.choice(["", "video", "Video"]),
            *[generate_metric() for _ in range(4)],
            *rng.choice([[], ["200"], [""], ["404", "", "extra"], ["", ""]]),
        ]
        line = "\t".join(fields)
        return _maybe_edge_case(
            rng, line, "", "\t" * 12, " ".join(fields), "\t".join(fields[:9])
        )

    lines = [generate_line() for _ in range(900)]
    lines += rng.choices(lines[:40], k=150)
    first_ingestion_time = datetime.datetime.fromtimestamp(
        LOG_START / 1000 + 25 * 3600, datetime.UTC
    )
    return [
        (
            line_id,
            f"collector{rng.randrange(3)}.log",
            first_ingestion_time + datetime.timedelta(days=rng.choice([0, 4, 10])),
            text,
        )
        for line_id, text in enumerate(lines)
    ]


def _generate_rating_tables(rng: Random) -> dict[str, list[tuple]]:
    def generate_user_id(n_users: int) -> int | None:
        return _maybe_edge_case(rng, 10**10 + rng.randrange(n_users), None, -1)

    def generate_movie_id() -> int | None:
        common_id = rng.choice([2116, 2116, *range(16)])
        return _maybe_edge_case(rng, common_id, None, -7, rng.randrange(100, 140))

    def generate_viewer() -> tuple:
        sex = _maybe_edge_case(rng, rng.choice("MMF"), None, "m", "f", "U", "")
        age = _maybe_edge_case(rng, rng.choice([18, 25, 35, 50]), None, -1, 0, 127)
        zipcodes = [None, "", "00123"]
        return (
            generate_user_id(85),
            sex,
            age,
            rng.choice([None, 0, 3]),
            rng.choice(zipcodes),
        )

    def generate_movie() -> tuple:
        genres = [
            None,
            "",
            "Drama",
            "drama| Drama |War",
            "|Comedy||",
            "Épic|épic",
            "War|\tWar",
        ]
        return (
            generate_movie_id(),
            rng.choice([None, "Part: 1", *EDGE_CASE_STRINGS]),
            rng.choice(genres),
        )

    def generate_rating() -> tuple:
        rating = _maybe_edge_case(rng, rng.randint(1, 5), None, -1, 0, 10, 127, -128)
        timestamp = (
            1_609_372_800 + 604_800 * rng.randrange(16) + rng.choice([0, 0, -1, 1, 2])
        )
        edge_case_timestamps = [None, -5, -(2**31), 2**31 - 1]
        return (
            generate_user_id(90),
            generate_movie_id(),
            rating,
            _maybe_edge_case(rng, timestamp, *edge_case_timestamps),
        )

    def generate_feed_line(row: tuple) -> str:
        fields = ["\\N" if value is None else str(value) for value in row]
        edge_case_fields = [*INVALID_INTEGERS, "+3", "300", "😀" * 1030]
        fields = [_maybe_edge_case(rng, text, *edge_case_fields) for text in fields]
        line = "::".join(fields)
        return _maybe_edge_case(
            rng, line, "", ":".join(fields), ":::".join(fields), f"{line}::x"
        )

    feed_specs = {
        "users": (generate_viewer, 110),
        "movies": (generate_movie, 40),
        "ratings": (generate_rating, 2500),
    }
    feed = [
        (folder, generate_feed_line(generate_row()))
        for folder, (generate_row, n) in feed_specs.items()
        for _ in range(n)
    ]
    return {
        "viewers": [generate_viewer() for _ in range(130)],
        "movies": [generate_movie() for _ in range(35)],
        "ratings": [generate_rating() for _ in range(4000)],
        "rating_feed": [
            (line_id, *row) for line_id, row in enumerate([*feed, ("other", "1::2")])
        ],
    }


def _generate_cell_tables(rng: Random) -> dict[str, list[tuple]]:
    families = [
        ("info", "snappy", 1),
        ("score", "snappy", 3),
        ("Score", "none", 2000),
        ("url's/列=簇 ", "gzip", 2**31 - 1),
        ("", "none", 2),
        ("unused", "gzip", 1),
    ]
    common_columns = [
        ("info", "student_id"),
        ("info", "class"),
        ("score", "understanding"),
    ]
    common_columns += [("score", "programming")] * 2

    def generate_row_key() -> str:
        return rng.choice(
            [*EDGE_CASE_STRINGS, *["shared"] * 12, *[f"s{n}" for n in range(16)]]
        )

    def generate_column() -> tuple[str, str]:
        family = rng.choice(["info", "score", "Score", "url's/列=簇 ", "", "legacy"])
        return rng.choice([*common_columns, (family, rng.choice(["", "a:b", "class"]))])

    def generate_value() -> str:
        edge_cases = [
            *EDGE_CASE_STRINGS,
            "07",
            "61.5",
            " 60",
            "60\n",
            "1234567890",
            "tab\tand\nfeed",
        ]
        return (
            rng.choice(edge_cases)
            if rng.random() < 0.2
            else rng.choice(["7", "60", "61"])
        )

    def generate_version() -> int:
        return rng.randrange(-5, 60)

    def generate_call(call_id: int) -> tuple:
        op = rng.choices(["put", "get", "delete", "ping"], [70, 25, 3, 2])[0]
        payload = (
            (*generate_column(), generate_value())
            if op == "put"
            else (None, None, None)
        )
        fields = [
            _maybe_edge_case(rng, field, None)
            for field in (generate_row_key(), *payload)
        ]
        return call_id, op, *fields, generate_version()

    def generate_student_row() -> tuple:
        scores = [rng.choice([None, -1, 7, 60, 100]) for _ in range(3)]
        student = _maybe_edge_case(rng, generate_row_key(), None), rng.choice(
            [None, "", "S1"]
        )
        return *student, *scores, generate_version()

    cell_values = {
        (generate_row_key(), *generate_column(), generate_version()): generate_value()
        for _ in range(900)
    }
    calls = [generate_call(call_id) for call_id in range(600)]
    return {
        "cell_families": families,
        "student_cells": [
            (*cell_key, value, version)
            for (*cell_key, version), value in cell_values.items()
        ],
        "cell_calls": calls + rng.choices(calls, k=80),
        "student_rows": [generate_student_row() for _ in range(120)],
    }


def _generate_text_tables(rng: Random) -> dict[str, list[tuple]]:
    common_words = [
        "it",
        "it",
        "is",
        "is",
        "what",
        "a",
        "It",
        "it,",
        "banana",
        "bandana",
        "ab",
        "ba",
    ]
    rare_words = [
        '"',
        '":{',
        "(1,2)",
        "}",
        '"x":{(1,1),',
        "é",
        "e\u0301",
        "😀😀😀😀😀",
        "\uffee",
        "学生",
    ]
    rare_words += [
        "a\tb",
        "a\u00a0b",
        "a\u2028b",
        "x" * 300,
        ".*",
        "%",
        "\\N",
        "\ufeff",
        "\x00",
    ]
    separators = [
        *[" "] * 12,
        "  ",
        "\n",
        "\n\n",
        " \n",
        "\r\n",
        "\r",
        "\r\r\n",
        "\n  \n",
    ]

    def generate_text(n_words: int) -> str:
        words = [
            rng.choice(rare_words if rng.random() < 0.15 else common_words)
            for _ in range(n_words)
        ]
        body = "".join(word + rng.choice(separators) for word in words)
        return rng.choice(["it ", " ", "\n"]) + rng.choice([body, body.rstrip()])

    def generate_content() -> str:
        return rng.choice(
            ["", " ", "\n", "\r\n\r\n", *[generate_text(rng.randrange(60))] * 16]
        )

    paths = [f"{folder}{n}.txt" for n in range(1, 13) for folder in ("", "deep/er/")]
    paths += [
        "4.v2.txt",
        "a/readme.txt",
        "b/readme.txt",
        "b/README",
        "x y+z%20.txt",
        "k=v/c=d.md",
    ]
    paths += [
        "box[1]/f (copy,2).txt",
        "b{x}.txt",
        "d), (e.txt",
        "q?*.txt",
        "n,7)",
        "#1;.txt",
    ]
    paths += [
        "_list",
        ".swap.txt",
        "_old/1.txt",
        "a/.git/2.txt",
        "_k=v/3.txt",
        "_metadata/4.txt",
    ]
    changes = [
        (
            change_id,
            rng.choice([*paths, "new/1.txt", "9z"]),
            rng.choice([None, generate_content()]),
        )
        for change_id in range(-3, 50)
    ]
    queries = [
        None,
        "",
        "  ",
        "it it",
        "is it is",
        "IT",
        "banan",
        "bnaana",
        "x" * 299,
        "zzzzzz",
        "😀",
    ]
    queries += [
        " ".join(rng.choices(common_words + rare_words, k=rng.randint(1, 3)))
        for _ in range(40)
    ]
    edge_case_files = [
        (path, "it is\r\nplain\n\n") for path in ("notes.gz", "a/b/log 12:30.txt")
    ]
    return {
        "text_files": [(path, generate_content()) for path in paths] + edge_case_files,
        "file_changes": rng.sample(changes * 2, k=80),
        "saved_searches": list(enumerate(queries)),
        "documents": [
            (1, generate_text(30)),
            (2, None),
            (3, ""),
            (10, generate_text(30)),
        ],
    }
