"""Extract the main text of web pages by removing lines shared with similar URLs on the same host.

HTML parsing first removes elements marked up as boilerplate, including content that differencing
cannot detect: adverts and comments that vary per page. The remaining lines are aligned with those
of the nearest pages, and shared lines are treated as the site template. Only line hashes are sorted
and compared, and each host, however large, is partitioned into overlapping blocks of pages.
"""

from collections import Counter
from functools import partial
from os.path import commonprefix
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from xxhash import xxh3_128_digest

from shoptrail.llm.corpus import sanitize_text
from shoptrail.llm.kernels.alignment import find_lcs_indices
from shoptrail.llm.kernels.markup import Page, parse_page
from shoptrail.llm.workers import Columns, map_batches
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.ranking import with_row_number
from shoptrail.runtime import materialize

# Capture groups: (1) host, (2) path and query string.
_URL_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)[^/?#]*([^#]*)"
_PAGES_PER_BLOCK = 64
# A page with the same headline and at least this fraction of another's text is a near-duplicate.
_NEAR_DUPLICATE_THRESHOLD = 0.8
_SHARED_LINES_SCHEMA = pa.schema(
    [("content_key", pa.binary()), ("shared", pa.list_(pa.int32()))]
)


def extract_main_text(pages: DataFrame, n_neighbours: int = 4) -> DataFrame:
    """Return `page_id`, `url`, `text` and `n_shared_lines` (lines removed) for each input row.

    Each page is compared with the `n_neighbours` pages on its host that have the closest paths,
    excluding its own duplicates; ties go to the earlier page. A line is removed if it appears in
    two neighbours, or in the only neighbour. Inside an `article` element it must appear in all
    `n_neighbours`, since articles quote each other. A page with no host or no neighbours keeps all
    its parsed lines. Null or empty HTML yields empty text, and duplicate rows yield identical
    results. Pages are not truncated; other columns are ignored.
    """
    pages_with_host = pages.select(
        col("page_id").cast("long"),
        "url",
        expr(f"coalesce(lower(regexp_extract(url, r'{_URL_PATTERN}', 1)), '') AS host"),
        sanitize_text("html"),
    )
    schema = "page_id long, url string, content_key binary, lines array<string>"
    parsed = map_batches(pages_with_host, _lines, schema)
    shared_lines = materialize(_find_shared_lines(pages_with_host, n_neighbours))
    main_lines_expr = "transform(array_except(sequence(0, size(lines) - 1), shared), place -> lines[place])"
    return lookup_join(parsed, shared_lines, "content_key", "left").selectExpr(
        "page_id",
        "url",
        rf"array_join(nvl2(shared, {main_lines_expr}, lines), '\n') AS text",
        "coalesce(array_size(shared), 0) AS n_shared_lines",
    )


def _find_shared_lines(pages_with_host: DataFrame, n_neighbours: int) -> DataFrame:
    """Return `content_key` and the `shared` line indices for each page with template lines."""
    paths = pages_with_host.filter("host != ''").selectExpr(
        "host", f"regexp_extract(url, r'{_URL_PATTERN}', 2) AS path", "html"
    )
    schema = """host string, path string, content_key binary, headline long, in_article boolean,
        hashes array<int>, sizes array<int>"""
    fingerprints = map_batches(paths, _fingerprint_pages, schema).filter(
        "size(hashes) > 0"
    )
    distinct_pages = fingerprints.groupBy(fingerprints.drop("path").columns).agg(
        F.min("path").alias("path")
    )
    first_block, last_block = (
        f"(rank_no + {offset:d}) div {_PAGES_PER_BLOCK}"
        for offset in (-n_neighbours, n_neighbours)
    )
    return (
        with_row_number(distinct_pages, ["host", "path", "content_key"])
        .withColumn("block", expr(f"explode(sequence({first_block}, {last_block}))"))
        .groupBy("block")
        .applyInArrow(
            lambda block: _diff_pages(block, n_neighbours),
            "content_key binary, shared array<int>",
        )
    )


def _parse_pages(hosts: pa.Array, htmls: pa.Array) -> tuple[list[Page], list[bytes]]:
    """Return the parsed pages and their content keys, which match for duplicates on one host."""
    pages = [parse_page(html) for html in htmls.to_pylist()]
    contents = (
        "\0".join([host, str(page.in_article), page.headline, *page.lines])
        for host, page in zip(hosts.to_pylist(), pages)
    )
    return pages, [xxh3_128_digest(content.encode()) for content in contents]


def _lines(ids: pa.Array, urls: pa.Array, hosts: pa.Array, htmls: pa.Array) -> Columns:
    pages, keys = _parse_pages(hosts, htmls)
    return ids, urls, keys, [page.lines for page in pages]


def _fingerprint_pages(hosts: pa.Array, paths: pa.Array, htmls: pa.Array) -> Columns:
    pages, keys = _parse_pages(hosts, htmls)
    return (
        hosts,
        paths,
        keys,
        [crc32(page.headline.encode()) for page in pages],
        [page.in_article for page in pages],
        [[crc32(line.encode()) - 2**31 for line in page.lines] for page in pages],
        [list(map(len, page.lines)) for page in pages],
    )


def _diff_pages(block: pa.Table, n_neighbours: int) -> pa.Table:
    pages = block.sort_by("rank_no").to_pylist()
    results = []
    for i, page in enumerate(pages):
        if page["rank_no"] // _PAGES_PER_BLOCK != page["block"]:
            continue
        window = (
            pages[max(i - n_neighbours, 0) : i] + pages[i + 1 : i + n_neighbours + 1]
        )
        neighbours = [other for other in window if other["host"] == page["host"]]
        if shared := _find_template_lines(
            page, sorted(neighbours, key=partial(_page_distance, page)), n_neighbours
        ):
            results.append({"content_key": page["content_key"], "shared": shared})
    return pa.Table.from_pylist(results, _SHARED_LINES_SCHEMA)


def _page_distance(page: dict, other: dict) -> tuple[int, int]:
    common_path = commonprefix([page["path"], other["path"]])
    return -len(common_path), abs(page["rank_no"] - other["rank_no"])


def _find_template_lines(
    page: dict, neighbours: list[dict], n_neighbours: int
) -> list[int]:
    """Return the indices of the lines that `page` shares with enough of its nearest neighbours."""
    alignments, total_chars = [], sum(page["sizes"])
    for other in neighbours:
        indices = find_lcs_indices(page["hashes"], other["hashes"])
        same_headline = page["headline"] and page["headline"] == other["headline"]
        if sum(page["sizes"][k] for k in indices) < total_chars * (
            _NEAR_DUPLICATE_THRESHOLD if same_headline else 1
        ):
            alignments.append(indices)
        if len(alignments) == n_neighbours:
            break
    min_votes = n_neighbours if page["in_article"] else min(len(alignments), 2)
    votes = Counter(index for indices in alignments for index in indices)
    return sorted(index for index, n in votes.items() if n >= min_votes)
