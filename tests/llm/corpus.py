"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from starloom.operators.literals import create_literal_df

DOCUMENTS_DDL = "doc_id long, text string"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
_SYLLABLES = "ba ke lo mi nu ra se ti vo wä ze ché stor plan grim und fel dro".split()


def generate_text(seed, num_words):
    """Generate synthetic text with skewed word frequencies, so it compresses like natural text."""
    rng = random.Random(seed)
    word_rng = random.Random()

    def generate_word():
        word_rng.seed(int(20_000 ** rng.random()))
        return "".join(word_rng.choices(_SYLLABLES, k=word_rng.randint(1, 4)))

    return " ".join(generate_word() for _ in range(num_words))


def replace_random_words(text, seed, num_edits):
    """Replace `num_edits` randomly chosen words in `text` with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_df(spark, rows, ddl=DOCUMENTS_DDL, num_partitions=3):
    """Create a DataFrame from `rows` with `num_partitions` partitions."""
    return create_literal_df(spark, rows, ddl).repartition(num_partitions)


def make_documents_df(spark, texts):
    """Create a documents DataFrame from `texts`, with sequential IDs starting at 0."""
    return make_df(spark, list(enumerate(texts)))


def collect_by_id(df, id_column="doc_id"):
    """Collect rows into a dict keyed by `id_column`."""
    return {row[id_column]: row for row in df.collect()}


def connected_components(node_ids, edges):
    """Map each node ID to the minimum ID in its connected component."""
    components = {node: {node} for node in node_ids}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(members) for node, members in components.items()}


def get_executed_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
