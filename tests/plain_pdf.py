"""Naive reference parser for simple PDFs. It shares no code with the library, so tests can compare the two."""

import math
import re
import zlib
from itertools import pairwise, product

import pyarrow.parquet as pq


def read_documents(data_dir: str) -> list[dict]:
    """Return the ``pdf_files`` rows whose path ends in .pdf, each with its ``cells`` (None if unreadable)."""
    files = pq.read_table(f"{data_dir}/pdf_files.parquet").to_pylist()
    return [
        {**file, "cells": _extract_cells(file)}
        for file in files
        if file["file_path"].endswith(".pdf")
    ]


def flatten_cells(documents: list[dict]) -> list[dict]:
    return [cell for document in documents for cell in document["cells"] or []]


def get_rejection_reason(document: dict) -> str | None:
    if document["cells"] is None:
        return "unreadable"
    columns = {
        cell["col_no"]
        for cell in document["cells"]
        if (cell["page_no"], cell["table_no"]) == (1, 0)
    }
    return {0: "no_table", 13: None}.get(len(columns), "wrong_width")


def _extract_cells(file: dict) -> list[dict] | None:
    data = file["pdf_bytes"] or b""
    if not (data.startswith(b"%PDF-") and data.rstrip().endswith(b"%%EOF")):
        return None
    cells = []
    tables = [
        (page_no, page, grid)
        for page_no, page in enumerate(_read_pages(data), 1)
        for grid in _find_grids(page)
    ]
    for table_no, (page_no, page, (xs, ys)) in enumerate(tables):
        matches = re.findall(r"(?s)Tf (\S+) (\S+) Td \((.*?)\) Tj ET", page)
        fragments = sorted(
            (-float(y), float(x), re.sub(r"\\(.)", r"\1", text))
            for x, y, text in matches
        )
        for row_no, (top, bottom) in enumerate(pairwise(ys)):
            for col_no, (left, right) in enumerate(pairwise(xs)):
                text = " ".join(
                    text
                    for y, x, text in fragments
                    if left <= x < right and top <= y < bottom
                )
                position = {
                    "page_no": page_no,
                    "table_no": table_no,
                    "row_no": row_no,
                    "col_no": col_no,
                }
                cells.append({"doc_id": file["doc_id"], **position, "cell_text": text})
    return cells


def _read_pages(data: bytes) -> list[str]:
    offsets = [
        int(offset)
        for offset in re.findall(
            rb"(\d{10}) \d{5} [fn]", data[data.rindex(b"\nxref") :]
        )
    ]
    pages = []
    for page_ref in re.findall(rb"(\d+) 0 R", re.search(rb"/Kids \[(.*?)\]", data)[1]):
        contents_ref = int(
            re.search(rb"/Contents (\d+)", data[offsets[int(page_ref)] :])[1]
        )
        header, _, rest = data[offsets[contents_ref] :].partition(b"stream\n")
        stream = rest[: int(re.search(rb"/Length (\d+)", header)[1])]
        pages.append(
            (zlib.decompress(stream) if b"Flate" in header else stream).decode("cp1252")
        )
    return pages


def _find_grids(page: str) -> list[tuple[list[float], list[float]]]:
    groups = []
    for match in re.findall(r"(?m)^(\S+) (\S+) m (\S+) (\S+) l S$", page):
        x0, y0, x1, y1 = map(float, match)
        box = (min(x0, x1), -max(y0, y1), max(x0, x1), -min(y0, y1))
        intersecting = [
            group
            for group in groups
            if any(_boxes_intersect(box, other) for other in group)
        ]
        groups = [group for group in groups if group not in intersecting] + [
            sum(intersecting, [box])
        ]
    grids = [
        (
            sorted({box[0] for box in group if box[0] == box[2]}),
            sorted({box[1] for box in group if box[1] == box[3]}),
        )
        for group in groups
    ]
    return sorted(
        ((xs, ys) for xs, ys in grids if len(xs) > 1 and len(ys) > 1),
        key=lambda grid: (grid[1][0], grid[0][0]),
    )


def _boxes_intersect(a: tuple, b: tuple) -> bool:
    return a[0] <= b[2] and b[0] <= a[2] and a[1] <= b[3] and b[1] <= a[3]


def reference_cells(pages: list, tolerance: float) -> list[tuple]:
    """Return (page, table, row, column, row span, column span, text) for each cell on unrotated pages.

    Merged cells are detected only when ``tolerance`` is nonzero.
    """

    def within_tolerance(a: tuple, b: tuple) -> bool:
        return (
            math.hypot(
                max(a[0] - b[2], b[0] - a[2], 0), max(a[1] - b[3], b[1] - a[3], 0)
            )
            <= tolerance
        )

    def snap_coordinates(values) -> dict[float, float]:
        return {
            value: min(cluster)
            for cluster in _connected_components(
                set(values), lambda a, b: abs(a - b) <= tolerance
            )
            for value in cluster
        }

    tables = []
    for page_no, (lines, fragments, *_) in enumerate(pages, 1):
        grids = []
        for rulings in _connected_components(
            [(min(a, c), min(b, d), max(a, c), max(b, d)) for a, b, c, d in lines],
            within_tolerance,
        ):
            snap_maps = [
                snap_coordinates(
                    ruling[axis]
                    for ruling in rulings
                    if ruling[axis] == ruling[axis + 2]
                )
                for axis in (0, 1)
            ]
            grids += [(rulings, snap_maps)] * all(
                len(set(snap_map.values())) > 1 for snap_map in snap_maps
            )
        snapped_tops = snap_coordinates(min(snap_maps[1]) for _, snap_maps in grids)
        grids.sort(key=lambda grid: (snapped_tops[min(grid[1][1])], min(grid[1][0])))
        tables += [(page_no, fragments, *grid) for grid in grids]

    cells = []
    for table_no, (page_no, fragments, rulings, snap_maps) in enumerate(tables):
        edges = [sorted(set(snap_map.values())) for snap_map in snap_maps]

        def should_merge(a: tuple, b: tuple) -> bool:
            if not tolerance or math.dist(a, b) != 1:
                return False
            axis = int(a[0] == b[0])
            start, end = edges[1 - axis][a[1 - axis] :][:2]
            parallel_rulings = (
                ruling for ruling in rulings if ruling[axis] == ruling[axis + 2]
            )
            spans = [
                ruling[1 - axis :: 2]
                for ruling in parallel_rulings
                if snap_maps[axis][ruling[axis]] == edges[axis][max(a, b)[axis]]
            ]
            endpoints = sorted(
                {
                    start,
                    end,
                    *(point for span in spans for point in span if start < point < end),
                }
            )
            covered_length = sum(
                q - p
                for p, q in pairwise(endpoints)
                if any(low <= p and q <= high for low, high in spans)
            )
            return 2 * covered_length <= end - start

        fragment_boxes = [
            tuple(
                sum(edge <= coord for edge in axis_edges) - 1
                for coord, axis_edges in zip(fragment, edges)
            )
            for fragment in fragments
        ]
        for boxes in _connected_components(
            product(*(range(len(axis_edges) - 1) for axis_edges in edges)), should_merge
        ):
            words = [
                fragment
                for fragment, box in zip(fragments, fragment_boxes)
                if box in boxes
            ]
            snapped_ys, (columns, rows) = snap_coordinates(y for _, y, _ in words), map(
                set, zip(*boxes)
            )
            text = " ".join(
                text
                for *_, text in sorted((snapped_ys[y], x, text) for x, y, text in words)
            )
            cells.append(
                (
                    page_no,
                    table_no,
                    min(rows),
                    min(columns),
                    len(rows),
                    len(columns),
                    text,
                )
            )
    return cells


def _connected_components(items, is_adjacent) -> list[list]:
    components = []
    for item in items:
        connected = [
            component
            for component in components
            if any(is_adjacent(item, other) for other in component)
        ]
        components = [
            component for component in components if component not in connected
        ] + [sum(connected, [item])]
    return components
