"""Small corpora for the LLM tests. All texts and languages are synthetic."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "aa": "the an ing er on st ed ly tion wh".split(),
    "bb": "sch ein ung keit ö ü der ver ge pf".split(),
    "cc": "ción os que ñ ado la mente rr ue ía".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row new group task key lot size place copy copies identity fingerprint node cell host cohort "
    "rule pattern stream weight score n_removed dotted.name"
).split()


def generate_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    """Generate random words in a synthetic language."""
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def generate_edge_case_texts(seed: int = 0) -> list[tuple[int | None, str | None]]:
    """Generate ``(doc_id, text)`` rows with duplicates, shared passages, a long text and other edge cases."""
    rng = random.Random(seed)
    shared_passage = generate_text(rng, 70)
    original = generate_text(rng, 400)
    words = original.split()
    texts = [
        original,
        None,
        "",
        " \t\r\n",
        "one",
        "Two WORDS",
        "12 34 !!",
        original,
        original.upper(),
        "\n " + original.replace(" ", " \t\x0b") + "\x0c",
        " ".join([*words[:200], "changed", *words[201:]]),
        " ".join(words[17:66]),
        " ".join(words[17:67]),
        "no break é\U0001f600\x00 " * 60,
        "spam " * 300,
        "ham " + "spam " * 120 + "eggs " + "spam " * 55 + "end",
        "x" * 5_000,
        f"{generate_text(rng, 30_000)} {original} {generate_text(rng, 30_000, 'bb')}",
        *(
            f"{generate_text(rng, rng.randint(0, 90))} {shared_passage} {generate_text(rng, 20, 'cc')}"
            for _ in range(30)
        ),
        *(generate_text(rng, rng.randint(1, 200), "bb") for _ in range(20)),
    ]
    duplicate_id_text = generate_text(rng, 80)
    null_id_text = generate_text(rng, 80)
    return [
        *enumerate(texts, -3),
        (2**62, shared_passage),
        (500, f"{duplicate_id_text} {shared_passage}"),
        (500, f"{duplicate_id_text} {shared_passage}"),
        (500, f"{shared_passage} but then {duplicate_id_text}"),
        (None, null_id_text),
        (None, original),
        (None, None),
        (600, null_id_text),
    ]


def create_documents_df(
    spark: SparkSession, texts: Sequence[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with an extra column for each conflicting name."""
    return with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", texts)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each conflicting name, with the name as its value."""
    return df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES])


def compute_component_ids(
    ids: Sequence[int | None], adjacency: Sequence[Sequence[int]]
) -> list[int | None]:
    """Return the minimum id in each row's connected component, given adjacency lists of row indices."""
    component_ids: dict[int, int | None] = {}
    for start in range(len(ids)):
        if start not in component_ids:
            visited, stack = {start}, [start]
            while stack:
                unvisited = set(adjacency[stack.pop()]) - visited
                visited |= unvisited
                stack += unvisited
            min_id = min(
                (ids[index] for index in visited if ids[index] is not None),
                default=None,
            )
            component_ids.update(dict.fromkeys(visited, min_id))
    return [component_ids[index] for index in range(len(ids))]
