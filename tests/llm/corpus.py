"""Small synthetic corpora for the tests."""

import random
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c ",
    "a",
    "Two words",
    "  Leading,   inner and trailing  \r\n",
    "Ünïcödé ÉCOLE İstanbul ΟΔΟΣ e\u0301 \u0301x \ufb01n no\u00a0break\u2003wide",
    "漢字だけの文章には空白がありません。🙂👩\u200d👩\u200d👧 \U000e0041",
    "<s> </s> <unk> <0x41> <|endoftext|> x<|startoftext|>y",
    "nul\x00inside \x00 \x00\x00 one\x01 \x01 it's 12345",
    "a\u2581b \u2581\u2581c" + " " * 70 + "=" * 90,
]

_SYLLABLES = "an ble de er ha in ly nd on ou re sh st th tion".split()
_STOP_WORDS = "the of and to in is that for".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random pseudo-words and stop words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(_STOP_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    sentences = []
    while num_words > 0:
        length = min(num_words, rng.randint(5, 16))
        sentences.append(
            " ".join(generate_word() for _ in range(length)).capitalize() + "."
        )
        num_words -= length
    return " ".join(sentences)


def insulting(
    seed: int, insults: Sequence[str] = ("grumblewack", "snorkpiffle")
) -> str:
    """Generate toxic text by inserting three made-up insults at random positions."""
    rng = random.Random(seed)
    words = generate_text(seed, 100).split()
    for _ in range(3):
        words.insert(rng.randrange(100), rng.choice(insults))
    return " ".join(words)


def junk(seed: int) -> str:
    """Generate low-quality text. The seed selects all caps, symbols, repetition or keyword spam."""
    words = generate_text(seed, 80).split()
    variants = [
        [f"{word.upper()}!!" for word in words],
        [f"{word}###" for word in words],
        [word for word in words[:8] for _ in range(10)],
        [f"{word} |" for word in words if len(word) > 4],
    ]
    return " ".join(variants[seed % len(variants)])


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return create_documents_df(spark, enumerate(texts))


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(2)


def create_labels_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, label int").coalesce(2)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns."""
    return df.withColumns({name: F.lit("clutter") for name in names})


def collect_sorted_by_id(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, sorted by the first column of ``df``."""
    rows = sorted(df.select(df.columns[0], *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]


def tokenize_ascii(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def reference_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Label nodes ``0 .. num_nodes - 1`` with their component's lowest id by depth-first search."""
    neighbours, component_ids = defaultdict(list), {}
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    for start in range(num_nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return [component_ids[node] for node in range(num_nodes)]
