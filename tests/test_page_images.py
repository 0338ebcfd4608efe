"""Tests for converting rasters to binarized page images."""

import struct
import zlib
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from ballotmill.jobs.scans import prepare_form_pages
from ballotmill.sources.table_set import TableSet
from tests.plain.forms import catalog
from tests.support import assert_same_rows, rows_of


def reference_white_pixels(raster):
    """Return the expected white-pixel mask using full 2D kernels, or None if the raster is invalid."""
    height = raster["height"]
    width = raster["width"]
    channels = raster["channels"]
    crop = 400 if raster["page_no"] == 1 else 300
    if None in raster.values() or channels not in (1, 3) or height <= crop:
        return None
    if not 0 < len(raster["pixels"]) == height * width * channels:
        return None
    image = np.frombuffer(raster["pixels"], np.uint8).reshape(height, width, channels)[
        crop:
    ]
    grey = np.floor(np.round((image * [0.299, 0.587, 0.114]).sum(axis=2), 6) + 0.5)

    def convolve(pixels, weights, pad_mode):
        kernel = np.outer(weights, weights) / sum(weights) ** 2
        padded = np.pad(pixels, len(weights) // 2, pad_mode)
        offsets = product(range(len(weights)), repeat=2)
        return np.floor(
            sum(
                kernel[y, x] * padded[y : y + height - crop, x : x + width]
                for y, x in offsets
            )
            + 0.5
        )

    blurred = convolve(grey, [1, 2, 1], "reflect")
    return (
        blurred
        > convolve(blurred, [np.exp(-(n**2) / 24.5) for n in range(-10, 11)], "edge")
        - 10
    )


def decode_png(png):
    chunks, offset = {}, 8
    while offset < len(png):
        (length,) = struct.unpack_from(">I", png, offset)
        chunk = png[offset + 4 : offset + 8 + length]
        assert struct.unpack_from(">I", png, offset + 8 + length) == (
            zlib.crc32(chunk),
        )
        chunks[chunk[:4]], offset = chunk[4:], offset + 12 + length
    width, height = struct.unpack_from(">II", chunks[b"IHDR"])
    scanlines = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(
        height, -1
    )
    return np.unpackbits(scanlines[:, 1:], axis=1)[:, :width]


def test_prepared_pages_match_direct_convolution(spark, data_dir, tables, tmp_path):
    expected_masks = {}
    for form in (form for form in catalog(tables["form_scans"]) if form["chosen"]):
        for raster in filter(None, reversed(form["rasters"] or [])):
            if raster["page_no"] in range(1, form["needed_pages"] + 1):
                expected_masks[form["form_id"], raster["page_no"]] = (
                    reference_white_pixels(raster)
                )
    result = prepare_form_pages(spark, data_dir, str(tmp_path))
    expected_stats = {
        key: (
            [False, None, None, None]
            if mask is None
            else [True, *mask.shape, int((~mask).sum())]
        )
        for key, mask in expected_masks.items()
    }
    assert_same_rows(
        result,
        [
            dict(zip(result.columns, [*key, *values]))
            for key, values in expected_stats.items()
        ],
    )
    for page in rows_of(
        TableSet(spark, str(tmp_path)).read("pages").where(F.col("problem").isNull())
    ):
        assert np.array_equal(
            decode_png(page["png"]), expected_masks[page["form_id"], page["page_no"]]
        )
