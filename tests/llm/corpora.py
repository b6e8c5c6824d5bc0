"""Small test corpora and helpers. All texts are synthetic, including the edge cases and malformed ones."""

import random

from hypothesis import settings

FAST_SETTINGS = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t\r\x0b\x0c ",
    "x",
    "two words",
    "12345 67890 !!!",
    "nul\x00inside and no break space \x1c separator",
    "Ünïcödé İstanbul ΣΊΣΥΦΟΣ straße é",
    "漢字だけの文章です。" * 30,
    "🙂🙃 emoji 👩‍👩‍👧 \U0010ffff �",
    "▁already▁marked <s> </s> <unk> <0x41> <|endoftext|>",
    "a" * 3000,
    " " * 500 + "indented",
    "ab " * 700,
]


def vocabulary(
    seed, size=3000, syllables="ba de ki lo mu na pe ri so tu va ze an er in ol"
):
    """Generate up to ``size`` distinct synthetic words."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return list(
        dict.fromkeys(
            "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
            for _ in range(size)
        )
    )


def generate_prose(rng, words, length):
    """Generate ``length`` words of text with punctuation and line breaks, favouring earlier entries in ``words``."""
    sampled_words = [words[int(len(words) * rng.random() ** 2)] for _ in range(length)]
    separators = rng.choices([" ", ", ", ". ", ".\n"], [86, 5, 6, 3], k=length)
    cased_words = [
        word.capitalize() if "." in prev_separator else word
        for word, prev_separator in zip(sampled_words, [".", *separators])
    ]
    return (
        "".join(
            word + separator for word, separator in zip(cased_words, separators)
        ).rstrip(" ,.\n")
        + "."
    )


def make_documents_df(spark, texts, num_partitions=3):
    """Create a documents DataFrame from texts or ``(doc_id, text)`` tuples."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(
        num_partitions
    )


def collect_sorted_by_id(df):
    """Collect the rows of a DataFrame sorted by ``doc_id``, nulls last."""
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))
