"""Small synthetic corpora for tests."""

import random

import pyarrow as pa

# Edge cases for tokenisation, case folding and normalisation.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "12 345 !!!",
    "  leading and trailing  ",
    "\N{KELVIN SIGN}elvin İstanbul ΟΔΟΣ Straße ÉCOLE e\N{COMBINING ACUTE ACCENT}cole",
    "no\N{NO-BREAK SPACE}break\N{EM SPACE}em \N{IDEOGRAPHIC SPACE} \x1cfile\x85next\N{LINE SEPARATOR}z",
    "漢字とかな。句読点、だけ！ 😀😀 𝔘𝔫𝔦 \x00nul\x7f",
    "it's they'll WE'VE don't''t ' s",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext </w> x</w>y",
]
# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = "key row maybe node rank words length prefix digest payload serial hash kept _word a.b".split()


def make_documents_df(spark, rows, num_partitions=3):
    """Create a DataFrame from (doc_id, text) pairs or plain texts, adding ``CONFLICTING_COLUMNS``."""
    pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in pairs], pa.int64()),
        "text": pa.array([text for _, text in pairs], pa.string()),
    }
    columns |= {
        name: pa.array(["extra"] * len(pairs), pa.string())
        for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns)).repartition(num_partitions)


def random_text(seed, num_words, vocabulary=5000):
    """Return ``num_words`` random words separated by spaces."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def make_overlapping_texts(seed, num_texts, vocabulary):
    """Generate texts that mix random words with passages copied from each other."""
    rng = random.Random(seed)
    texts = [random_text(seed, 40, vocabulary)]
    while len(texts) < num_texts:
        words = []
        for _ in range(rng.randrange(1, 5)):
            source_words = rng.choice(texts).split()
            start = rng.randrange(len(source_words))
            words += source_words[start : start + rng.randrange(8, 30)]
            words += random_text(rng.random(), rng.randrange(1, 20), vocabulary).split()
        texts.append(" ".join(words))
    rng.shuffle(texts)
    return texts
