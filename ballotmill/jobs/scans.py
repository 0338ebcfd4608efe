"""Select scanned forms and preprocess their page images for OCR. Reads `form_scans`."""

import struct
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotmill.election import matches_filters
from ballotmill.functions.text import (
    FOLDER_CAPTIONS,
    LEVELS,
    parse_folder_levels,
    get_parent_folder,
    is_unit_folder,
)
from ballotmill.operators.joining import prefilter_by_keys
from ballotmill.schemas import SCHEMAS
from ballotmill.sources.file_tree import FileTree
from ballotmill.sources.filesystem import escape_glob
from ballotmill.sources.table_set import Snapshot, TableSet
from ballotmill.sources.workspace import new_output_path
from ballotmill.vocabulary import CONST, LIST

# Scan classification: identify tally forms, infer their election type and deduplicate rescans.

# Party-list forms have four pages, with vote counts on the first three. Constituency forms have counts on page 1.
LIST_PAGE_COUNT = 4
REQUIRED_PAGES = {LIST: 3, CONST: 1}


def is_form_scan() -> Column:
    """Return whether a file is a readable PDF located directly in a unit folder."""
    return (
        F.col("file_path").endswith(".pdf")
        & F.isnotnull("page_count")
        & is_unit_folder(get_parent_folder("file_path"))
    )


def infer_election_type() -> Column:
    """Infer a scanned form's election type from its page count."""
    return F.when(F.col("page_count") == LIST_PAGE_COUNT, LIST).otherwise(CONST)


def needed_pages(election_type: Column) -> Column:
    """Return the number of leading pages that contain vote counts for an election type."""
    return F.when(election_type == LIST, REQUIRED_PAGES[LIST]).otherwise(
        REQUIRED_PAGES[CONST]
    )


def classify_scans(scans: DataFrame) -> DataFrame:
    """Filter to scanned forms and add their geography columns and `election_type`."""
    form_cols = get_parent_folder("file_path").alias(
        "unit_folder"
    ), infer_election_type().alias("election_type")
    return (
        scans.where(is_form_scan())
        .select("form_id", "file_path", *form_cols)
        .withColumns(parse_folder_levels("unit_folder"))
    )


def chosen_forms(scans: DataFrame) -> DataFrame:
    """Deduplicate scans by unit folder and election type, keeping the greatest file path, and add `needed_pages`."""
    dedup_window = Window.partitionBy("unit_folder", "election_type").orderBy(
        F.desc("file_path")
    )
    ranked = classify_scans(scans).withColumn("rank", F.rank().over(dedup_window))
    return (
        ranked.where(F.col("rank") == 1)
        .drop("rank")
        .withColumn("needed_pages", needed_pages(F.col("election_type")))
    )


def catalog_scans(scans: DataFrame) -> DataFrame:
    """Return all scanned forms, with a `chosen` flag marking those kept by deduplication."""
    required_pages = chosen_forms(scans).select("form_id", "needed_pages")
    is_chosen = F.col("needed_pages").isNotNull().alias("chosen")
    forms = classify_scans(scans).join(required_pages, "form_id", "left")
    return forms.select("form_id", *LEVELS, "election_type", is_chosen, "needed_pages")


def find_scans(
    tree: FileTree, page_counts: DataFrame, **levels: Sequence[str]
) -> DataFrame:
    """List the files directly inside a tree's unit folders, as input for `catalog_scans` and `summarize_unit_scans`.

    `levels` maps folder levels to allowed values, such as province=["ลำพูน"]; other folders are never listed.
    `form_id` and `page_count` are joined from `page_counts` on `file_path`, and are null for unmatched files.
    """
    files = tree.scan(
        FOLDER_CAPTIONS,
        matches_filters(levels) & is_unit_folder(get_parent_folder("file_path")),
    )
    file_metadata = prefilter_by_keys(
        page_counts.select("file_path", "form_id", "page_count"),
        files.select("file_path"),
    )
    return files.join(file_metadata, "file_path", "left")


def summarize_unit_scans(found: DataFrame) -> DataFrame:
    """Return each unit folder's two chosen file paths (null for a missing form) and its skipped file counts by reason.

    Skipped files are `ignored` (not a .pdf), `unreadable`, or `superseded` by another scan of the same form.
    """
    is_pdf = F.col("file_path").endswith(".pdf")
    list_path, const_path = (
        F.max(
            F.when(
                is_form_scan() & (infer_election_type() == election_type),
                F.col("file_path"),
            )
        )
        for election_type in (LIST, CONST)
    )
    chosen_count = F.isnotnull(list_path).cast("long") + F.isnotnull(const_path).cast(
        "long"
    )
    return found.groupBy(
        get_parent_folder("file_path").alias("unit_folder"), "province"
    ).agg(
        list_path.alias("list_path"),
        const_path.alias("const_path"),
        F.count_if(~is_pdf).alias("ignored"),
        F.count_if(is_pdf & F.isnull("page_count")).alias("unreadable"),
        (F.count_if(is_form_scan()) - chosen_count).alias("superseded"),
    )


# Image preprocessing for OCR: crop, denoise and binarize.

# Letterhead height, in pixels, to crop from the top of the first page and of later pages.
FIRST_PAGE_CROP, LATER_PAGE_CROP = 400, 300

# Adaptive threshold: a pixel is black if it is at least MARGIN below the Gaussian mean of its WINDOW x WINDOW block.
WINDOW, SIGMA, MARGIN = 21, 3.5, 10

_PAGE_SCHEMA = "form_id bigint, page_no int, problem string, height int, width int, black_pixels bigint, png binary"
_PAGE_ARROW_SCHEMA = pa.schema(
    {
        "form_id": pa.int64(),
        "page_no": pa.int32(),
        "problem": pa.string(),
        "height": pa.int32(),
        "width": pa.int32(),
        "black_pixels": pa.int64(),
        "png": pa.binary(),
    }
)


def preprocess_required_pages(scans: DataFrame) -> DataFrame:
    """Apply `binarize_pages` to the required pages of the chosen forms.

    Raw pixels dominate the data size, so they are binarized before any shuffle. Only the 1-bit images
    are joined to the chosen forms, at the cost of also processing the few superseded scans.
    """
    return binarize_pages(extract_required_rasters(scans)).join(
        chosen_forms(scans), "form_id", "left_semi"
    )


def extract_required_rasters(scans: DataFrame) -> DataFrame:
    """Return one row per required form page that has a raster, keeping the first of any duplicate page numbers."""
    first_raster_per_page = F.transform(
        F.sequence(F.lit(1), needed_pages(infer_election_type())),
        lambda page_no: F.get(
            F.filter("rasters", lambda raster: raster.page_no == page_no), 0
        ),
    )
    forms = scans.where(is_form_scan() & F.isnotnull("rasters"))
    return forms.select("form_id", F.inline(F.array_compact(first_raster_per_page)))


def crop_rasters(rasters: DataFrame) -> DataFrame:
    """Crop the letterhead from each raster. Invalid rasters get a `problem` message and null pixels."""
    height, width, channels = (F.col(name) for name in ("height", "width", "channels"))
    crop_height = F.when(F.col("page_no") == 1, FIRST_PAGE_CROP).otherwise(
        LATER_PAGE_CROP
    )
    row_bytes = width.cast("bigint") * channels
    problem = (
        F.when(
            height.isNull() | row_bytes.isNull() | F.isnull("pixels"), "a field is null"
        )
        .when(~channels.isin(1, 3), "neither grey nor RGB")
        .when((height <= crop_height) | (width <= 0), "nothing below the letterhead")
        .when(
            ~F.try_multiply(height, row_bytes).eqNullSafe(F.length("pixels")),
            "pixels do not match the size",
        )
    )
    is_valid = F.isnull("problem")
    return rasters.withColumn("problem", problem).withColumns(
        {
            "height": F.when(is_valid, height - crop_height),
            "width": F.when(is_valid, width),
            "pixels": F.when(
                is_valid, F.substr("pixels", (crop_height * row_bytes + 1).cast("int"))
            ),
        }
    )


def binarize_pages(rasters: DataFrame) -> DataFrame:
    """Crop and binarize each raster into a 1-bit `png` with its size and `black_pixels`, or report a `problem`."""
    return crop_rasters(rasters).mapInArrow(_binarize_batches, _PAGE_SCHEMA)


def _binarize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = batch.drop_columns("pixels").to_pylist()
        for page, pixels in zip(pages, batch["pixels"]):
            if page["problem"] is None:
                shape = page["height"], page["width"], page["channels"]
                white_mask = _threshold_image(
                    np.frombuffer(pixels.as_buffer(), np.uint8).reshape(shape)
                )
                page.update(
                    black_pixels=int(white_mask.size - white_mask.sum()),
                    png=_encode_bilevel_png(white_mask),
                )
        yield pa.RecordBatch.from_pylist(pages, _PAGE_ARROW_SCHEMA)


def _threshold_image(image: np.ndarray) -> np.ndarray:
    """Return the adaptive threshold's white-pixel mask. Grayscale and blur use integers for exact half-up rounding."""
    luma_weights = np.array(
        [299, 587, 114] if image.shape[2] == 3 else [1000], np.int32
    )
    grayscale = (image @ luma_weights + 500) // 1000
    blurred = (
        _apply_separable_filter(grayscale, np.array([1, 2, 1], np.int32), "reflect") + 8
    ) // 16
    gaussian_kernel = np.exp(-0.5 * ((np.arange(WINDOW) - WINDOW // 2) / SIGMA) ** 2)
    local_mean = np.floor(
        _apply_separable_filter(
            blurred.astype(float), gaussian_kernel / gaussian_kernel.sum(), "edge"
        )
        + 0.5
    )
    return blurred > local_mean - MARGIN


def _apply_separable_filter(
    image: np.ndarray, weights: np.ndarray, pad_mode: str
) -> np.ndarray:
    """Apply the 1-D kernel `weights` vertically and then horizontally."""
    image = np.pad(image, len(weights) // 2, pad_mode)
    for axis in (0, 1):
        image = np.einsum(
            "yxk,k->yx", sliding_window_view(image, len(weights), axis), weights
        )
    return image


def _encode_bilevel_png(white_mask: np.ndarray) -> bytes:
    def encode_chunk(chunk_type: bytes, data: bytes) -> bytes:
        return (
            struct.pack(">I", len(data))
            + chunk_type
            + data
            + struct.pack(">I", zlib.crc32(chunk_type + data))
        )

    height, width = white_mask.shape
    unfiltered_rows = np.pad(np.packbits(white_mask, axis=1), ((0, 0), (1, 0)))
    return b"".join(
        (
            b"\x89PNG\r\n\x1a\n",
            encode_chunk(
                b"IHDR", struct.pack(">IIBBBBB", width, height, 1, 0, 0, 0, 0)
            ),
            encode_chunk(b"IDAT", zlib.compress(unfiltered_rows.tobytes())),
            encode_chunk(b"IEND", b""),
        )
    )


def prepare_pages(form_scans: DataFrame, report_dir: str) -> Snapshot:
    """Write the `pages` table, with a binarized PNG or a `problem` for each required page of the chosen forms."""
    transaction = TableSet(form_scans.sparkSession, report_dir).begin()
    transaction.replace("pages", preprocess_required_pages(form_scans))
    return transaction.commit()


def catalog_form_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every scanned form with its unit, its election type and whether it was kept by deduplication."""
    form_scans = spark.read.schema(SCHEMAS["form_scans"]).parquet(
        escape_glob(f"{data_dir}/form_scans.parquet")
    )
    return catalog_scans(form_scans)


def prepare_form_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the required pages of the chosen forms as binarized images for OCR, and return per-page metadata."""
    form_scans = spark.read.schema(SCHEMAS["form_scans"]).parquet(
        escape_glob(f"{data_dir}/form_scans.parquet")
    )
    snapshot = prepare_pages(form_scans, out_dir or new_output_path(spark, "pages"))
    return snapshot.read("pages").select(
        "form_id",
        "page_no",
        F.col("problem").isNull().alias("usable"),
        "height",
        "width",
        "black_pixels",
    )


PLANS = (catalog_form_scans, prepare_form_pages)
