"""Small synthetic corpora with edge cases, and single-machine reference implementations."""

import random
import re
from collections import Counter

from pyspark.sql.functions import create_map, lit
from xxhash import xxh64_intdigest

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two WORDS",
    "  two\twords \n",
    "ÉCOLE école ΟΔΟΣ İstanbul straße e\u0301 🙂🙂 中文字 \0 no\u00a0break\u2028line\x1c\x85end",
]
# Column names that the operators use internally, plus some that require quoting.
CONFLICTING_COLUMNS = (
    "row owner data id count key _salt _position source rank draw a.b `c` _ ___".split()
)


def generate_text(num_words, seed):
    """Generate synthetic sentences in which about 30% of the words are stop words."""
    rng = random.Random(seed)

    def generate_word():
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to", "that"])
        return "".join(
            rng.choices("ka lo mi ré stu ven pra ñu dor chi bel".split(), k=3)
        )

    return " ".join(
        generate_word() + ("." if n % 9 == 8 else "") for n in range(num_words)
    )


def make_document_rows(texts):
    """Build (id, text) rows, then append an exact duplicate, a null-id copy and a duplicate id."""
    rows = list(enumerate(texts))
    return [
        *rows,
        rows[-1],
        (None, rows[-1][1]),
        (rows[-1][0], generate_text(60, "reused id")),
    ]


def make_documents_df(spark, rows, *output_columns):
    """Build a DataFrame of up to three partitions, with conflicting internal and output columns."""
    extra_columns = {
        name: lit("theirs") for name in (*CONFLICTING_COLUMNS, *output_columns)
    }
    extra_columns |= {
        "tags": create_map(lit("k"), lit(1)),
        "nothing": lit(None).cast("int"),
    }
    return make_df(spark, DOCUMENT_SCHEMA, rows).coalesce(3).withColumns(extra_columns)


def assert_input_columns_preserved(result_df, docs_df, *added_columns):
    """Assert that input columns are preserved unless overwritten, and return the result rows."""
    assert result_df.columns == [
        name for name in docs_df.columns if name not in added_columns
    ] + list(added_columns)
    rows = result_df.collect()
    assert all(row[name] == "theirs" for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def split_lowercase_words(text):
    return [word.encode().lower() for word in WORD_PATTERN.findall(text or "")]


def reference_simhash(text):
    words = split_lowercase_words(text)
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(fingerprints, radius=3):
    """Map each fingerprint to its connected component, linking pairs within the Hamming radius."""
    components = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for a in components:
        for b in components:
            if (a ^ b).bit_count() <= radius and b not in components[a]:
                merged = components[a] | components[b]
                components.update(dict.fromkeys(merged, merged))
    return components


def reference_remove_repeats(texts, window=200):
    """Yield the removed spans and the retained byte segments for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[n : n + window]
        for data in encoded_texts
        for n in range(len(data) - window + 1)
    )
    for data in encoded_texts:
        mask = bytearray(b"k" * len(data))
        for n in range(len(data) - window + 1):
            if window_counts[data[n : n + window]] > 1:
                mask[n : n + window] = b"x" * window
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        yield spans, [data[slice(*match.span())] for match in re.finditer(b"k+", mask)]
