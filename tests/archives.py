"""Builders for small test archives. All articles, label codes and malformed values are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from topicmill.sources.tables import SCHEMAS

START = datetime(2025, 3, 3, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}

TINY_ARCHIVE_TABLES = {
    "train_docs": [
        (1, None, "the oil oil oil price"),
        (2, None, "the vote vote"),
        (3, None, "court"),
    ],
    "train_labels": [(1, "MCAT"), (2, "GCAT"), (3, "GCAT")],
    "test_docs": [
        (1, None, "oil"),
        (2, None, "the the the vote"),
        (3, None, "oil"),
        (4, None, "vote"),
    ],
    "test_labels": [(1, "MCAT"), (2, "GCAT"), (3, "ECAT"), (4, "G15")],
    "stop_words": [("the",)],
}

TOPIC_WORDS = {
    "CCAT": "profit merger shares firm dividend co-op plant board".split(),
    "ECAT": "inflation deficit growth jobs budget trade gdp rates".split(),
    "GCAT": "minister vote court treaty eu police talks party".split(),
    "MCAT": "futures bond index dollar oil wheat yield rally".split(),
}
COMMON_WORDS = "the of and said year up on it new a".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t ",
    "123 4.5% !!!",
    "the of and",
    "U.S. firms don't co-operate!",
    "&quot;AT&amp;T&quot; up 3.5% &lt;b&gt; &amplitude &AMP; &q.uot;x",
    "end.Start  two+three\ttab\fform\vfeed ++",
    "café über İx \N{KELVIN SIGN}elvin \U0001f600oil",
    "line\nbreak\r\nand\rreturn",
    "\N{NO-BREAK SPACE}nbsp\N{LINE SEPARATOR}separator\u0085",
    "\N{ZERO WIDTH NO-BREAK SPACE}marked oil",
    "oil " * 3000 + "vote",
    "w" * 5000,
    "  padded profit  ",
]
EDGE_CASE_LABEL_LINES = [
    None,
    "",
    "E11,E12",
    "ccat",
    "CCAT,CCAT",
    " CCAT,MCAT\t",
    "C15, GCAT",
    ",,ECAT,,",
    "CATTLE",
    "GCAT\n",
    "emptyCAT,MCAT",
    "O'CAT\\${x},ÉCAT",
    "CCAT,ECAT,GCAT,MCAT,C15,C15",
]


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the declared schema of table ``name``."""
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[name].split(","))
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_archive(archive_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table of an archive. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        write_table(archive_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(archive_dir)


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from ``START``, the start of the feeds."""
    return START + timedelta(**offset)


def _generate_article(rng: random.Random) -> tuple[str, str]:
    topics = rng.sample(sorted(TOPIC_WORDS), rng.choice([1, 1, 1, 2]))
    noise_words = rng.choice([*TOPIC_WORDS.values()])
    vocabulary = (
        COMMON_WORDS
        + [word for topic in topics for word in TOPIC_WORDS[topic]]
        + noise_words
    )
    rare_words = [
        "".join(rng.choices("bkz", k=3)) + rng.choice("aeiou") for _ in range(2)
    ]
    codes = [f"{topic[0]}{rng.randint(10, 18)}" for topic in topics] + topics
    return " ".join(
        rng.choices(vocabulary, k=rng.randint(1, 14)) + rare_words
    ).capitalize() + ".", ",".join(codes)


def _corpus(rng: random.Random, n_regular: int) -> tuple[list[tuple], list[tuple]]:
    entries = [_generate_article(rng) for _ in range(n_regular)]
    entries += [(text, _generate_article(rng)[1]) for text in EDGE_CASE_TEXTS]
    entries += [(_generate_article(rng)[0], line) for line in EDGE_CASE_LABEL_LINES]
    entries += [entries[0]] * 7
    ids = rng.sample([*range(-20, 200), 2**40, 2**40 + 5], len(entries) + 2)
    docs = [
        (doc_id, rng.choice(["Oslo", "Oslo", "oslo", "", None]), text)
        for doc_id, (text, _) in zip(ids, entries)
    ]
    labels = [(doc_id, line) for doc_id, (_, line) in zip(ids, entries)]
    return [*docs, (ids[-2], f"Only{n_regular}", "unlabelled zebra")], [
        *labels,
        (ids[-1], "ORPHANCAT"),
    ]


def _generate_feeds(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    articles, labels = [], []
    entries = [_generate_article(rng) for _ in range(45)] + list(
        zip(EDGE_CASE_TEXTS, EDGE_CASE_LABEL_LINES)
    )
    for message_id, (text, line) in enumerate(entries):
        # A third of the messages are versions of the same article.
        doc_id = 1 if message_id % 3 == 0 else rng.randint(2, 40)
        published_at = at(
            hours=rng.randrange(0, 150, 6), minutes=rng.choice([0, 0, 40])
        )
        delay = timedelta(
            hours=rng.choice([-1, 0, 1, 24, 200]), microseconds=rng.choice([0, 1])
        )
        text = text and f"{text} {rng.choice(['novel', 'fresh', 'qq', ''])}"
        event_time = None if message_id % 11 == 5 else published_at
        articles.append(
            (message_id, doc_id, "Oslo", event_time, published_at + delay, text)
        )
        labelled_at = published_at + timedelta(
            hours=rng.choice([0, 5, 72]), microseconds=rng.choice([-1, 0, 0, 1])
        )
        if message_id % 8:
            labels.append(
                (message_id, doc_id, labelled_at, at(hours=rng.randrange(300)), line)
            )
    articles += [(900, 900, None, at(days=20), at(days=20), "never coded")]
    articles += [(901, 901, None, None, at(days=2), "undated")]
    labels += [
        (900, 901, at(days=3), at(days=3), "GCAT"),
        (901, 999, at(days=1), at(days=1), "GCAT"),
    ]
    return articles + articles[::9], labels + labels[::9]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with nulls, duplicates, negative and huge ids, special characters, and late and repeated messages."""
    rng = random.Random(7)
    train_docs, train_labels = _corpus(rng, 70)
    test_docs, test_labels = _corpus(rng, 25)
    predictions = [
        "ccat",
        "ccat",
        "ecat",
        "gcat",
        "mcat",
        "CCAT",
        "ccat ",
        "gcat\n",
        "",
        None,
    ]
    article_feed, label_feed = _generate_feeds(rng)
    queries = [
        None,
        "",
        "the of",
        "Oil OIL vote",
        "vote oil",
        "unknown",
        "&quot;profit&quot; co-op",
        "U.S. zebra",
    ]
    return {
        "train_docs": train_docs,
        "train_labels": train_labels,
        "test_docs": test_docs,
        "test_labels": test_labels,
        "saved_predictions": [
            (row[0], rng.choice(predictions)) for row in test_docs[2:]
        ]
        + [(5000, "ccat")],
        "article_feed": article_feed,
        "label_feed": label_feed,
        "stop_words": [
            (term,)
            for term in [
                "the",
                "the",
                "of",
                "and",
                "",
                " ",
                "said ",
                "On",
                "it's",
                "new\n",
                "a",
            ]
        ],
        "custom_stop_words": [
            (term,) for term in ["the", "year", "year", " up", "\t", "oil"]
        ],
        "watch_terms": [
            (term,)
            for term in ["oil", "oil", "the", "VOTE", "oil vote", "absent", "firm"]
        ],
        "search_queries": list(enumerate(queries)),
        "documents": [
            (doc_id, text, rng.choice(["en", "de", "", None]))
            for doc_id, _, text in train_docs
        ],
    }


def make_low_cardinality_tables(seed: int) -> dict[str, list[tuple]]:
    """Build random tables with few distinct words, codes and timestamps, so ties and empty groups are common."""
    rng = random.Random(seed)
    words = rng.sample(
        [
            "aaa",
            "bbb",
            "ccc",
            "dd",
            "the",
            "e-f",
            "g'hh",
            "null",
            "nan",
            "\0",
            '"q"',
            "ß",
        ],
        3 + seed % 9,
    )
    codes = rng.sample(
        [
            "ACAT",
            "BCAT",
            "CAT",
            "acat",
            "aCAT",
            " ACAT",
            "X1",
            "x1",
            "",
            "{x}CAT",
            "éCAT",
        ],
        4 + seed % 7,
    )
    boundary_ids = [-(2**63), 2**63 - 1]
    day_offset = rng.choice(
        [0, (datetime(1970, 1, 1, tzinfo=timezone.utc) - START).days]
    )

    def maybe_null(value):
        return None if rng.random() < 0.12 else value

    def gen_text():
        return maybe_null(
            rng.choice([" ", "  ", ", "]).join(rng.choices(words, k=rng.randint(0, 4)))
        )

    def gen_label_line():
        return maybe_null(",".join(rng.choices(codes, k=rng.randint(0, 3))))

    def gen_timestamp():
        return at(
            days=day_offset + rng.randint(-2, 3), microseconds=rng.choice([0, 0, -1, 1])
        )

    def gen_ids():
        return rng.sample([*range(-6, 14), *boundary_ids], rng.randint(8, 22))

    def gen_articles():
        return [
            (doc_id, rng.choice(["a", "=a", "", None]), gen_text())
            for doc_id in gen_ids()
        ]

    feed_ids = [1, 1, 2, 3, 4, 5, *boundary_ids]
    return {
        "train_docs": gen_articles(),
        "test_docs": gen_articles(),
        "train_labels": [(doc_id, gen_label_line()) for doc_id in gen_ids()],
        "test_labels": [(doc_id, gen_label_line()) for doc_id in gen_ids()],
        "saved_predictions": [
            (doc_id, maybe_null(rng.choice(["acat", "bcat"]))) for doc_id in gen_ids()
        ],
        "article_feed": [
            (
                key,
                rng.choice(feed_ids),
                None,
                maybe_null(gen_timestamp()),
                gen_timestamp(),
                gen_text(),
            )
            for key in gen_ids()
        ]
        * 2,
        "label_feed": [
            (
                key,
                rng.choice(feed_ids),
                gen_timestamp(),
                gen_timestamp(),
                gen_label_line(),
            )
            for key in gen_ids()
        ]
        * 2,
        "stop_words": [("the",)] * (seed % 3),
        "custom_stop_words": [("aaa",)],
        "watch_terms": [("aaa",), ("",)],
        "search_queries": [(query_id, gen_text()) for query_id in gen_ids()],
        "documents": [
            (doc_id, gen_text(), maybe_null(rng.choice(["en", "EN"])))
            for doc_id in gen_ids()
        ],
    }
