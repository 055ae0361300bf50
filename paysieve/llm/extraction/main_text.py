"""Main text extraction: what a page says that the other pages of its host do not."""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.llm.arrays import (
    to_list_array,
    from_list_array,
    lengths_to_offsets,
    segment_ids,
    segment_sums,
)
from paysieve.llm.extraction.blocks import parse_page
from paysieve.llm.extraction.repeats import (
    WindowCounts,
    RepeatedSubstrings,
    isin_hashes,
)
from paysieve.llm.side_tables import SideTable, releasing_shuffles
from paysieve.llm.workers import Batches, map_batches, map_cogroups, map_texts
from paysieve.runtime.workspace import materialize

SHARD_BYTES = 8 << 20
SHARD_PAGES = 256

_SHARD_KEYS = ["host", "shard"]
_COUNTS_SCHEMA = "host string, window long, pages long"


class BoilerplateSettings(NamedTuple):
    """What counts as boilerplate.

    A block does if a share ``covered`` of its words lies in substrings of ``min_tokens`` tokens or more that are on
    at least ``min_pages`` distinct pages and on a ``template_share`` of them. Outside a declared article, a
    ``recurring_share`` is enough, which catches rotating adverts and the templates of a site's sections.

    Articles do share passages, so inside one that share is enough only for blocks that rotate: each has at most
    ``rotating_chars`` characters and repeats whole on ``rotating_pages`` pages or more, and it takes several of them
    to reach the ``template_share``.
    """

    min_tokens: int = 5
    min_pages: int = 3
    template_share: float = 0.6
    recurring_share: float = 0.1
    covered: float = 0.7
    rotating_chars: int = 200
    rotating_pages: int = 10


def extract_main_text(
    pages: DataFrame,
    boilerplate: BoilerplateSettings = BoilerplateSettings(),
    *,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Each page's ``page_id``, ``url`` and main ``text``: the blocks of its ``html`` that remain, one to a line.

    Markup that declares itself a menu, advert, comment and so on is left out first. Suffix arrays over the pages of
    a host then find the boilerplate that is not declared. A large host is worked on in shards of about ``SHARD_PAGES``
    pages, or fewer if they exceed ``shard_bytes``. Their counts are added up, so no text depends on the shards.

    Pages with the same text count once. A page that would lose all of its text, or most of its article, is a near
    copy of others and keeps it. Null or empty HTML gives empty text, pages whose URL is null or has no host form one
    host, repeated rows are answered as often as they come, and other columns are ignored.
    """
    hosted = pages.select(
        F.col("page_id").cast("long"),
        "url",
        "html",
        extract_host(F.col("url")).alias("host"),
    )
    room = F.greatest(F.octet_length("html") / shard_bytes, F.lit(1 / SHARD_PAGES))
    rooms = hosted.select(
        "host", F.xxhash64("html").alias("markup"), room.alias("room")
    )
    copies = rooms.groupBy("host", "markup").agg(
        F.sum("room").alias("all"), F.max("room").alias("one")
    )
    needed = F.ceil(F.sum("all")).alias("row_shards"), F.ceil(F.sum("one")).alias(
        "text_shards"
    )
    # The pages are parsed once for counting and once for stripping, so that their text is never on disk twice.
    parsed = map_texts(hosted, "html", _parse_pages, "text string, declared boolean")
    with releasing_shuffles(pages.sparkSession):
        sizes = SideTable(copies.groupBy("host").agg(*needed).filter("row_shards > 1"))
        parsed = sizes.attach(parsed, host=F.col("host"))
        texts = parsed.filter("text != ''").withColumn(
            "shard", _assign_shard("text_shards", "text")
        )
        shards = texts.groupBy(*_SHARD_KEYS).agg(F.collect_set("text").alias("texts"))
        frequent = _find_frequent_windows(shards, sizes, boilerplate)
        rotating = _find_rotating_blocks(shards, boilerplate)
        templates = materialize(_null_safe_join(frequent, rotating, ["host"], "left"))

    shard = _assign_shard("row_shards", "page_id", "url", "text").alias("shard")
    sharded = parsed.select("host", shard, "page_id", "url", "text", "declared")
    strip = partial(_remove_shard_boilerplate, boilerplate=boilerplate)
    templates = _replicate_across_shards(templates, sizes, "row_shards")
    return map_cogroups(
        sharded, templates, _SHARD_KEYS, strip, "page_id long, url string, text string"
    )


def extract_host(url: Column) -> Column:
    """The host of a URL in lower case, without user and port; empty if it has none."""
    host = F.regexp_extract(
        url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)", 1
    )
    return F.coalesce(F.lower(host), F.lit(""))


def _parse_pages(html: pa.Array) -> list[pa.Array]:
    pages = [parse_page(page) for page in html.to_pylist()]
    return [
        pa.array(["\n".join(page.blocks) for page in pages]),
        pa.array([page.declared for page in pages]),
    ]


def _assign_shard(shards: str, *columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.coalesce(shards, F.lit(1)))


def _replicate_across_shards(
    hosts: DataFrame, sizes: SideTable, shards: str
) -> DataFrame:
    numbers = F.sequence(F.lit(0), F.coalesce(shards, F.lit(1)) - 1)
    return sizes.attach(hosts, host=F.col("host")).select(
        *hosts.columns, F.explode(numbers).alias("shard")
    )


def _null_safe_join(
    rows: DataFrame, other: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """A join that takes nulls. It adds no filter to its inputs, so all steps share one shuffle of the texts."""
    names = {key: f"other_{key}" for key in keys}
    matches = [F.col(key).eqNullSafe(F.col(name)) for key, name in names.items()]
    return rows.join(other.withColumnsRenamed(names), matches, how).drop(
        *names.values()
    )


def _with_total_pages(rows: DataFrame, shards: DataFrame) -> DataFrame:
    return _null_safe_join(
        rows,
        shards.groupBy("host").agg(F.sum(F.size("texts")).alias("total")),
        ["host"],
    )


def _find_rotating_blocks(
    shards: DataFrame, boilerplate: BoilerplateSettings
) -> DataFrame:
    """Per ``host`` that has any: the short blocks that are ``rotating``, so that together they make a template."""

    def may_rotate(block: Column) -> Column:
        tokens = F.size(F.split(block, " ")) + 2
        return (F.length(block) <= boilerplate.rotating_chars) & (
            tokens >= boilerplate.min_tokens
        )

    texts = shards.select("host", "shard", F.posexplode("texts").alias("page", "text"))
    blocks = F.explode(F.array_distinct(F.filter(F.split("text", "\n"), may_rotate)))
    sightings = texts.select("host", "shard", "page", blocks.alias("block"))
    pages = F.col("count")
    template = F.col("total") * boilerplate.template_share
    least = F.greatest(
        F.col("total") * boilerplate.recurring_share, F.lit(boilerplate.rotating_pages)
    )
    counts = _with_total_pages(sightings.groupBy("host", "block").count(), shards)
    recurring = _null_safe_join(
        sightings,
        counts.filter((pages >= least) & (pages < template)),
        ["host", "block"],
    )
    together = F.count_distinct("shard", "page").alias("count"), F.collect_set(
        "block"
    ).alias("rotating")
    return (
        recurring.groupBy("host", "total")
        .agg(*together)
        .filter(pages >= template)
        .select("host", "rotating")
    )


def _find_frequent_windows(
    shards: DataFrame, sizes: SideTable, boilerplate: BoilerplateSettings
) -> DataFrame:
    """Per ``host`` that has any: its frequent ``windows``, the ``pages`` that each is on, and its ``total`` of pages.

    Each of a host's distinct ``texts`` is in one shard. A shard first reports the windows that reach half of the
    lowest share in it. The shards that are silent on a window hold less than half of the pages that it needs, so a
    frequent window is always reported for the other half. Those candidates are then counted exactly in all shards.
    """
    share = min(boilerplate.template_share, boilerplate.recurring_share)

    def reaching(counts: DataFrame, least: Column) -> DataFrame:
        sums = counts.groupBy("host", "window").agg(F.sum("pages").alias("pages"))
        reached = _with_total_pages(sums, shards).filter(F.col("pages") >= least)
        listed = reached.groupBy("host", "total").agg(
            F.collect_list(F.struct("window", "pages")).alias("counts")
        )
        return listed.select(
            "host", "total", F.col("counts.window").alias("windows"), "counts.pages"
        )

    report = partial(_emit_candidate_windows, boilerplate=boilerplate, share=share / 2)
    reports = map_batches(
        sizes.attach(shards, host=F.col("host")), report, _COUNTS_SCHEMA
    )
    candidates = reaching(reports, F.col("total") * (share / 2))
    recount = partial(_count_candidate_windows, length=boilerplate.min_tokens)
    counts = map_cogroups(
        shards,
        _replicate_across_shards(candidates, sizes, "text_shards"),
        _SHARD_KEYS,
        recount,
        _COUNTS_SCHEMA,
    )
    return reaching(
        counts, F.greatest(F.col("total") * share, F.lit(boilerplate.min_pages))
    )


def _emit_candidate_windows(
    batches: Batches, boilerplate: BoilerplateSettings, share: float
) -> Batches:
    for batch in batches:
        for host, texts, shards in zip(
            batch["host"], batch["texts"], batch["text_shards"].fill_null(1).to_pylist()
        ):
            counts = RepeatedSubstrings(
                pc.split_pattern(texts.values, "\n"), boilerplate.min_tokens
            ).count()
            # Only a shard that holds its whole host can tell that a window is on too few pages.
            least = max(share * len(texts), boilerplate.min_pages if shards == 1 else 1)
            yield _build_counts_batch(host, counts, counts.pages >= least)


def _count_candidate_windows(
    shard: pa.Table, candidates: pa.Table, length: int
) -> pa.Table:
    if not len(shard) or not len(candidates):
        return pa.schema(
            {"host": pa.string(), "window": pa.int64(), "pages": pa.int64()}
        ).empty_table()
    counts = RepeatedSubstrings(
        pc.split_pattern(shard["texts"][0].values, "\n"), length
    ).count()
    wanted = isin_hashes(counts.windows, from_list_array(candidates["windows"])[1])
    return pa.table(_build_counts_batch(shard["host"][0], counts, wanted))


def _build_counts_batch(
    host: pa.Scalar, counts: WindowCounts, chosen: np.ndarray
) -> pa.RecordBatch:
    windows = counts.windows[chosen]
    pages = counts.pages[chosen]
    return pa.record_batch(
        {"host": pa.repeat(host, len(windows)), "window": windows, "pages": pages}
    )


def _remove_shard_boilerplate(
    shard: pa.Table, template: pa.Table, boilerplate: BoilerplateSettings
) -> pa.Table:
    texts = shard["text"].combine_chunks()
    filled = pc.not_equal(texts, "")
    if len(template) and filled.true_count:
        declared = shard["declared"].filter(filled).to_numpy()
        stripped = _remove_boilerplate(
            pc.split_pattern(texts.filter(filled), "\n"),
            declared,
            template,
            boilerplate,
        )
        texts = pc.replace_with_mask(texts, filled, stripped)
    return pa.table({"page_id": shard["page_id"], "url": shard["url"], "text": texts})


def _remove_boilerplate(
    pages: pa.ListArray,
    declared: np.ndarray,
    template: pa.Table,
    boilerplate: BoilerplateSettings,
) -> pa.Array:
    """The text of each page without its boilerplate blocks. ``template`` is one row with what their host repeats."""
    counts = WindowCounts(
        *(from_list_array(template[name])[1] for name in WindowCounts._fields)
    )
    total = template["total"][0].as_py()
    blocks = pages.flatten()
    offsets = lengths_to_offsets(pages.value_lengths().to_numpy())
    page_of_block = segment_ids(offsets)
    lengths = pc.binary_length(blocks).to_numpy()
    repeats = RepeatedSubstrings(pages, boilerplate.min_tokens)

    def remove(
        kept: np.ndarray, page_share: float, must_remain: np.ndarray | float
    ) -> np.ndarray:
        """Remove what so many pages share, from each page of which more than the given share then remains."""
        coverage = repeats.coverage(
            max(boilerplate.min_pages, page_share * total), counts
        )
        unique = kept & (coverage < boilerplate.covered)
        enough_left = segment_sums(
            lengths * unique, offsets
        ) > must_remain * segment_sums(lengths * kept, offsets)
        return np.where(enough_left[page_of_block], unique, kept)

    kept = remove(
        np.ones(len(blocks), bool),
        boilerplate.template_share,
        np.where(declared, 0.25, 0),
    )
    rotating = pc.is_in(blocks, pc.list_flatten(template["rotating"])).to_numpy(
        zero_copy_only=False
    )
    kept = np.where(
        declared[page_of_block] & ~rotating,
        kept,
        remove(kept, boilerplate.recurring_share, 0.5),
    )
    return pc.binary_join(
        to_list_array(
            lengths_to_offsets(segment_sums(kept, offsets)), blocks.filter(kept)
        ),
        "\n",
    )
