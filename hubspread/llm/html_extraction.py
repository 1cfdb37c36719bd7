"""Extract the main text of web pages using container paths selected by per-host voting.

Scoring a page in isolation is unreliable: a long notice can outscore a short article. Instead, each page votes for
the path of its best container, Spark counts the votes by host, and text is extracted from the top-voted path. When
the per-host results are small enough to broadcast, only the votes are shuffled. Otherwise the pages are shuffled too,
and adaptive query execution splits the skewed partitions of large hosts.
"""

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count,
    make_valid_utf8,
    map_from_entries,
    md5,
    struct,
    when,
)

from hubspread.llm.batches import to_utf8_bytes
from hubspread.llm.columns import restore_input_columns, stash_input_columns, url_host
from hubspread.llm.html_page import Page
from hubspread.operators.joins import is_within_broadcast_limit
from hubspread.sources.workspace import materialize, staged

MIN_SHARE = 0.1
MIN_VOTES = 2

# A suspect block is boilerplate if it is on at least this share of a host's pages, and on more than `MIN_VOTES` pages.
REPEATED_SHARE = 0.5

_EXACT = "exact"
_GENERALISED = "generalised"
_BLOCK = "repeated block"


def select_paths_by_vote(
    pages: DataFrame,
    url: str = "url",
    html: str = "html",
    min_share: float = MIN_SHARE,
    min_votes: int = MIN_VOTES,
) -> DataFrame:
    """Return the container paths with at least `min_votes` votes and `min_share` of their host's total.

    The columns are `host`, `kind`, `path`, `path_hash` and `votes`. A page votes for both the exact and the
    generalised path of its best container, so a class or id with digits only matters if many pages share it. A host
    may use several templates, so up to `1 / min_share` paths of each kind can be selected. Votes are deduplicated by
    the best container's text, so duplicate pages and site-wide notices cannot inflate the counts. Pages without a host
    or text do not vote. Rows of kind `repeated block` have an empty path and the hash of a recurring suspect block.
    """

    def emit_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, html_values = batch["host"].to_pylist(), batch["html"]
            if votes := [
                vote
                for host, html in zip(hosts, html_values)
                for vote in _generate_votes(host, html.as_py())
            ]:
                yield pa.RecordBatch.from_pylist(votes)

    host_pages_df = pages.select(
        make_valid_utf8(url_host(url)).alias("host"), to_utf8_bytes(html).alias("html")
    )
    schema = "host string, kind string, path string, path_hash long, text binary"
    votes_df = (
        host_pages_df.filter("host != ''").mapInArrow(emit_votes, schema).distinct()
    )
    vote_counts_df = votes_df.groupBy("host", "kind", "path", "path_hash").agg(
        count("*").alias("votes")
    )
    vote_share = col("votes") / col("turnout")
    is_repeated = (vote_share >= REPEATED_SHARE) & (col("votes") > min_votes)
    meets_threshold = when(col("kind") == _BLOCK, is_repeated).otherwise(
        vote_share >= min_share
    )
    with staged(vote_counts_df, "path-votes") as staged_counts_df:
        host_totals_df = (
            staged_counts_df.filter(col("kind") == _EXACT)
            .groupBy("host")
            .agg(F.sum("votes").alias("turnout"))
        )
        candidates_df = staged_counts_df.filter(col("votes") >= min_votes).join(
            materialize(host_totals_df, "host-turnout"), "host"
        )
        return materialize(
            candidates_df.filter(meets_threshold).drop("turnout"), "winners"
        )


def extract_main_text(
    pages: DataFrame,
    selected_paths: DataFrame | None = None,
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Add a `text` column with each page's main text: one block per line, entities decoded, whitespace collapsed.

    `selected_paths` is the output of `select_paths_by_vote`, computed from `pages` by default. Text comes from the
    container with the most votes. The page's own scores break ties, and are the fallback if it has no selected path
    or no host. Null, empty and text-free pages give an empty string, and malformed markup is parsed on a best-effort
    basis. All rows are kept, including duplicates, empty input gives empty output, and an existing `text` column is
    replaced. Each page is parsed in memory, using a few times its size plus about 0.5 KB per element.
    """
    selected_paths = (
        select_paths_by_vote(pages, url, html)
        if selected_paths is None
        else selected_paths
    )
    vote_map = map_from_entries(collect_list(struct("path_hash", "votes")))
    host_votes_df = (
        selected_paths.groupBy("host")
        .agg(vote_map.alias("votes"))
        .select(md5("host").alias("host_hash"), "votes")
    )

    @arrow_udf("string")
    def extract_texts(html_values: pa.Array, vote_maps: pa.Array) -> pa.Array:
        return pa.array(
            (
                _extract_page_text(html.as_py(), votes.as_py())
                for html, votes in zip(html_values, vote_maps)
            ),
            "string",
        )

    keyed_pages_df = stash_input_columns(
        pages, host_hash=md5(url_host(url)), html=to_utf8_bytes(html)
    )
    host_votes_df = materialize(host_votes_df, "host-winners")
    # Per-host rows vary in size, so check the broadcast limit against the selected paths instead.
    keyed_pages_df = keyed_pages_df.join(
        (
            broadcast(host_votes_df)
            if is_within_broadcast_limit(selected_paths)
            else host_votes_df
        ),
        "host_hash",
        "left",
    )
    return restore_input_columns(
        keyed_pages_df.withColumn("text", extract_texts("html", "votes")), "text"
    )


def _generate_votes(host: str, html: bytes) -> Iterator[dict]:
    page = Page(html.decode(errors="replace"))
    best_container = page.main_container({})
    if best_container.score:
        text_hash = xxhash.xxh3_64_digest(page.text_of(best_container))
        block_votes = [
            (_BLOCK, "", digest)
            for digest in page.suspect_blocks(best_container).values()
        ]
        for kind, path, path_hash in (
            *zip(
                (_EXACT, _GENERALISED),
                best_container.spelled_paths(),
                best_container.paths,
            ),
            *block_votes,
        ):
            yield {
                "host": host,
                "kind": kind,
                "path": path,
                "path_hash": path_hash,
                "text": text_hash,
            }


def _extract_page_text(html: bytes, vote_counts: list[tuple[int, int]] | None) -> str:
    page = Page(html.decode(errors="replace"))
    votes = dict(vote_counts or [])
    return page.text_of(page.main_container(votes), votes)
