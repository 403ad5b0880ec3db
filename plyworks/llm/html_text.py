"""Extract the main text of web pages by classifying their blocks with a bidirectional LSTM.

The labeller reads a page's blocks in both directions, so each prediction uses the whole page as
context: the same sentence can be article text on one page and a reader's comment on another.
"""

import random
from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyworks.llm import bilstm
from plyworks.llm.block_features import block_vectors
from plyworks.llm.frames import bounded_sample, map_texts, text_or_empty
from plyworks.llm.html_blocks import Page, parse_page
from plyworks.llm.page_layouts import (
    generate_filler_sentences,
    labels_from_markup,
    generate_synthetic_page,
)

# LSTM time steps are batched across many pages, which needs large chunks.
_CHUNK_BYTES = 1 << 20

_MAX_TRAINING_BLOCKS = 100


def _parse_pages(markup: pa.Array) -> list[Page]:
    return [parse_page(page.decode(errors="replace")) for page in markup.to_pylist()]


def _train_on_pages(
    pages: list[Page], n_synthetic_pages: int, seed: int
) -> bilstm.BiLstm:
    """Train on labels derived from the pages' markup, plus synthetic pages built from their text."""
    rng = random.Random(seed)
    sentences = [
        block.text for page in pages for block in page.blocks if not block.link_share
    ]
    sentences = sentences or generate_filler_sentences(rng)
    short_pages = [page for page in pages if len(page.blocks) <= _MAX_TRAINING_BLOCKS]
    examples = [(page, labels_from_markup(page)) for page in short_pages]
    examples += [
        generate_synthetic_page(sentences, rng) for _ in range(n_synthetic_pages)
    ]
    pages, labels = zip(*examples)
    lengths = list(map(len, labels))
    return bilstm.train(
        block_vectors(pages), lengths, np.concatenate(labels), seed=seed
    )


def train_labeller(
    pages: DataFrame,
    html: str = "html",
    max_pages: int = 300,
    max_page_bytes: int = 200_000,
    n_synthetic_pages: int = 5_000,
    seed: int = 1,
) -> bilstm.BiLstm:
    """Train on a hash-based sample of up to `max_pages` distinct pages within `max_page_bytes`.

    Training runs on an executor, so only the weights are collected to the driver.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labeller = _train_on_pages(
                _parse_pages(batch[0].flatten()), n_synthetic_pages, seed
            )
            yield pa.record_batch(
                {"weights": [weights.tolist() for weights in labeller]}
            )

    markup = pages.select(text_or_empty(html).cast("binary").alias("html"))
    sample = bounded_sample(
        markup.filter(F.octet_length("html") <= max_page_bytes), max_pages
    )
    training_df = sample.agg(F.sort_array(F.collect_list("html")))
    weight_rows = training_df.mapInArrow(
        fit, "weights array<array<array<double>>>"
    ).collect()
    return bilstm.BiLstm(*(np.array(row["weights"], np.float32) for row in weight_rows))


def main_texts(labeller: bilstm.BiLstm, markup: pa.Array) -> pa.Array:
    """Return the main text of each page in a binary array of HTML."""
    pages = _parse_pages(markup)
    lengths = np.array([len(page.blocks) for page in pages])
    is_main = np.split(
        labeller.log_odds(block_vectors(pages), lengths) > 0, np.cumsum(lengths)
    )
    main_blocks = (
        compress(page.blocks, mask.tolist()) for page, mask in zip(pages, is_main)
    )
    return pa.array(
        ["\n".join(block.text for block in blocks) for blocks in main_blocks],
        pa.string(),
    )


def extract_main_text(
    pages: DataFrame,
    labeller: bilstm.BiLstm | None = None,
    html: str = "html",
    output: str = "text",
) -> DataFrame:
    """Add an `output` column with each page's article blocks in document order, one per line.

    Character references are decoded, whitespace runs within a block collapse to one space, and
    `<br>` ends a block. `labeller` defaults to `train_labeller(pages)`.

    A null page is treated as empty, and a page without an article yields an empty string. Long,
    deeply nested and malformed pages are parsed in full. Rows are classified independently, so
    duplicate rows get identical texts and ids are ignored. A block with a probability of exactly
    0.5 is dropped. An existing `output` column is overwritten and all other columns are preserved.
    Empty input returns no rows.
    """
    labeller = labeller or train_labeller(pages, html)
    text = map_texts(
        text_or_empty(html),
        lambda: partial(main_texts, labeller),
        "string",
        _CHUNK_BYTES,
    )
    return pages.withColumn(output, text)
