"""Small test corpora. All texts, names and numbers are synthetic."""

import random

from topicmill.sources.tables import frame_from_rows

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row_key",
    "doc",
    "group",
    "kept",
    "size",
    "key",
    "range",
    "length",
    "ids",
    "names",
    "a.b",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "It's  two\n\n words\t",
    "ÉCOLE École İ K naïve é \U0001f600 中文     x　 y\u0085 z\x1f \0",
    "<|endoftext|> stays text",
    "a" * 30_000,
]


def generate_text(
    seed: int, n_words: int = 80, syllables: str = "ba de ki lo mu ne ra so tu vi"
) -> str:
    """Generate sentences of random pseudo-words, one sentence per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 3)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, n_words, 10)
    )


def make_edge_case_rows() -> list[tuple]:
    """Build rows with nulls in every column, empty and very long texts, extreme and duplicate ids, and duplicate rows."""
    rows = [
        (doc_id, text, "en", "web")
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, generate_text(0, 30_000)])
    ]
    rows += [(100 + i, generate_text(i, 40 + 9 * i), "en", "web") for i in range(30)]
    rows += [
        (None, generate_text(50), "en", "web"),
        (None, None, None, None),
        (200, generate_text(51), None, None),
    ]
    rows += [
        (-(2**63), generate_text(52), "en", None),
        (2**63 - 1, generate_text(52), None, "web"),
    ]
    return (
        rows
        + [(300, generate_text(53), "en", "web")] * 3
        + [(300, generate_text(54), "en", "web")]
    )


def documents(spark, rows):
    """Create a documents DataFrame with ``CONFLICTING_COLUMNS`` appended. Rows may omit language and source."""
    docs = frame_from_rows(spark, rows, DOCUMENTS_SCHEMA)
    return docs.selectExpr("*", *(f"'own' AS `{name}`" for name in CONFLICTING_COLUMNS))


def with_conflicting_columns(rows):
    """Pad the rows to match the output of :func:`documents`."""
    return [
        (*row, *[None] * (4 - len(row)), *["own"] * len(CONFLICTING_COLUMNS))
        for row in rows
    ]
