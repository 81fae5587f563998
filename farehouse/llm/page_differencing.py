"""Main text extraction by diffing each web page against the page with the nearest URL on the same host.

Pages with similar paths usually share a template, so lines that appear in both in the same order are
treated as boilerplate. They are found as a longest common subsequence (LCS) and removed.

Markup heuristics correct the diff's false negatives and false positives. Ads, comments and menus that
vary between pages match no neighbour, so anything marked up as such is also removed. Two articles may
contain the same sentence by chance, so a shared line is kept if it is prose inside article markup or
appears among the page's own paragraphs.
"""

from collections import Counter, defaultdict
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from farehouse.llm.batches import make_text_udf
from farehouse.llm.html_lines import Line, extract_text_lines
from farehouse.llm.words import as_strings
from farehouse.operators.skew import skew_join, with_row_number
from farehouse.sources.scratch import delete_materialized, materialize

_URL = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*)([^#]*)"


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article from each (``page_id``, ``url``, ``html``) row, one text block per line.

    Returns ``page_id``, ``url``, ``text``, ``n_chars``, ``neighbour_id`` (the page it was compared
    with) and ``n_shared_lines``. Only line hashes are exchanged when comparing pages.

    A null or empty page yields empty text. Pages with identical lines are deduplicated for the diff, so
    none is compared with its own copy. A page with no host, or the only page on its host, has no neighbour
    and falls back to markup alone. Each input row yields one output row, including duplicates and null ids.
    Pages are never truncated, extra columns are ignored, and empty input produces empty output.
    """
    spark = pages.sparkSession
    hash_lines_udf = make_text_udf(spark, _hash_page_lines, "lines array<bigint>")
    extract_udf = make_text_udf(spark, _extract_articles, "text string")
    pages = pages.select(
        "page_id",
        "url",
        "html",
        F.struct("page_id", F.xxhash64("url", "html")).alias("page"),
    )
    outlines = materialize(
        pages.select(
            "page",
            F.lower(F.regexp_extract("url", _URL, 1)).alias("host"),
            F.regexp_extract("url", _URL, 2).alias("path"),
            hash_lines_udf("html")["lines"].alias("lines"),
        )
    )
    candidates = outlines.filter(
        (F.col("host") != "") & (F.size("lines") > 0)
    ).withColumn("version", F.xxhash64("lines"))
    diffs = materialize(
        skew_join(
            candidates, _diff_page_versions(candidates), ["host", "version"]
        ).select("page", "difference.*")
    )
    delete_materialized(outlines)

    # Force a sort-merge join: there is a diff per page, so avoid a broadcast however well the file compresses.
    joined = pages.join(diffs.distinct().hint("merge"), "page", "left")
    return joined.withColumn("text", extract_udf("html", "shared")["text"]).select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("bigint").alias("n_chars"),
        "neighbour_id",
        F.coalesce(F.array_size("shared"), F.lit(0)).alias("n_shared_lines"),
    )


def longest_common_subsequence(left: list[int], right: list[int]) -> list[int]:
    """Return the indices in ``left`` of a longest common subsequence with ``right``.

    Bit-parallel: each row of the dynamic programming table is stored as one integer (Crochemore et al., 2001).
    """
    common = set(left).intersection(right)
    indices = [idx for idx, line in enumerate(left) if line in common]
    masks, right = defaultdict(int), [line for line in right if line in common]
    for bit, idx in enumerate(indices):
        masks[left[idx]] |= 1 << bit
    full_mask = (1 << len(indices)) - 1

    def compute_rows(row: int, lines: list[int]) -> list[int]:
        rows = [row]
        for line in lines:
            matches = rows[-1] & masks[line]
            rows.append(((rows[-1] + matches) | (rows[-1] - matches)) & full_mask)
        return rows

    # To save memory, store only the first row of each band and recompute the rest during backtracking.
    band_size = int(len(right) ** 0.5) + 1
    bands = [
        right[start : start + band_size] for start in range(0, len(right), band_size)
    ]
    first_rows = [full_mask]
    for band in bands[:-1]:
        first_rows.append(compute_rows(first_rows[-1], band)[-1])
    lcs_indices, remaining_mask = [], full_mask
    for band, first_row in reversed(list(zip(bands, first_rows))):
        rows = compute_rows(first_row, band)
        for prev_row, curr_row in zip(rows[-2::-1], rows[::-1]):
            if (curr_row & remaining_mask).bit_count() < (
                prev_row & remaining_mask
            ).bit_count():
                bit = (~curr_row & remaining_mask).bit_length() - 1
                lcs_indices.append(indices[bit])
                remaining_mask = (1 << bit) - 1
    return lcs_indices[::-1]


def _diff_page_versions(outlines: DataFrame) -> DataFrame:
    """Compute the ``difference`` between each distinct page ``version`` on a ``host`` and its nearest neighbour."""
    first_address = F.min(
        F.struct("path", F.col("page.page_id").cast("bigint").alias("page_id"))
    )
    versions = outlines.groupBy("host", "version", "lines").agg(
        first_address.alias("address")
    )
    ranked = with_row_number(
        versions, ["host"], ["address", "version"], "rank", sized_by=outlines
    )
    rank, offset = F.col("rank"), F.col("offset")
    page = F.struct("version", "address.path", "address.page_id", "lines")
    page_aggs = [
        F.first(F.when(offset == shift, page), ignorenulls=True) for shift in (0, -1, 1)
    ]
    compare_udf = make_text_udf(
        outlines.sparkSession,
        _compare_with_neighbours,
        "neighbour_id bigint, shared array<int>",
    )
    return (
        ranked.withColumn("offset", F.explode(F.lit([-1, 0, 1])))
        .repartition("host", rank - offset)
        .groupBy("host", rank - offset)
        .agg(
            page_aggs[0].alias("own"),
            F.array_compact(F.array(*page_aggs[1:])).alias("neighbours"),
        )
        .dropna(subset="own")
        .select(
            "host",
            "own.version",
            compare_udf("own.path", "own.lines", "neighbours").alias("difference"),
        )
    )


def _hash_page_lines(pages: pa.Array) -> list[list]:
    return [
        [
            [
                xxh3_64_intdigest(line.text.encode()) >> 1
                for line in extract_text_lines(page)
            ]
            for page in as_strings(pages)
        ]
    ]


def _compare_with_neighbours(
    paths: pa.Array, outlines: pa.Array, neighbours: pa.Array
) -> list[list]:
    nearest = [
        _find_nearest_page(*(cell.as_py() for cell in row))
        for row in zip(paths, outlines, neighbours)
    ]
    return [[page_id for page_id, _ in nearest], [shared for _, shared in nearest]]


def _find_nearest_page(
    path: str, lines: list[int], neighbours: list[dict]
) -> tuple[int | None, list[int]]:
    """Return the id of the adjacent page with the longest common path prefix, and the shared line indices."""
    neighbours.sort(key=lambda page: -len(commonprefix([path, page["path"]])))
    matches = [
        (page["page_id"], longest_common_subsequence(lines, page["lines"]))
        for page in neighbours
    ]
    max_unmatched = max((len(lines) - len(shared) for _, shared in matches), default=0)
    # Skip a neighbour that leaves far fewer unmatched lines than the other: it is a near-duplicate article.
    return next(
        (
            match
            for match in matches
            if 2 * (len(lines) - len(match[1])) >= max_unmatched
        ),
        (None, []),
    )


def _extract_articles(pages: pa.Array, shared: pa.Array) -> list[list]:
    pairs = zip(as_strings(pages), shared.to_pylist())
    return [
        [
            _extract_article(extract_text_lines(page), set(indices or ()))
            for page, indices in pairs
        ]
    ]


def _extract_article(lines: list[Line], shared: set[int]) -> str:
    def is_article_prose(line: Line) -> bool:
        return line.nearness == 2 and line.is_prose

    content = {
        idx: line
        for idx, line in enumerate(lines)
        if not line.is_furniture and (is_article_prose(line) or not line.is_links)
    }
    max_nearness = max(
        (line.nearness for line in content.values() if not line.is_links), default=0
    )
    content = {
        idx: line for idx, line in content.items() if line.nearness == max_nearness
    }
    unmatched_chars = Counter()
    for idx, line in content.items():
        unmatched_chars[line.slot] += 0 if idx in shared else len(line.text)
    body_slot = max(unmatched_chars, key=unmatched_chars.get, default=None)
    # If the page is a single run of similar elements, its structure gives no signal, so drop the shared lines.
    if len(unmatched_chars) == 1 or not unmatched_chars[body_slot]:
        body_slot = None
    return "\n".join(
        line.text
        for idx, line in content.items()
        if idx not in shared or line.slot == body_slot or is_article_prose(line)
    )
