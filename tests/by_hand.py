"""Reference implementations of the page and CSV jobs in plain Python, without Spark.

Scripts and literals are parsed character by character and CSV is handled by the `csv` module, so
no regexes are shared with the library. Each public method returns the expected rows for the query
of the same name.
"""

import csv
import hashlib
import io
import json
import math
from collections import Counter, defaultdict
from datetime import date
from pathlib import Path
from statistics import fmean

import pyarrow.parquet as pq

from tests.comparison import get_sql_rows
from tracklag.schemas import MEASURE_VARIABLES, MEASURES, REQUESTED_VARIABLES

AVG_DELAY_HEADER = "Avg Delay (in min)"
PAYLOAD_MARKERS = {"summary": "primaryData", "series": "tooltipData"}


def _find_tag_end(html: str, pos: int) -> int:
    prev_char = ""
    while pos < len(html) and html[pos] != ">":
        if prev_char == "=" and html[pos] in "\"'" and html[pos] in html[pos + 1 :]:
            pos = html.index(html[pos], pos + 1)
        if not html[pos].isspace():
            prev_char = html[pos]
        pos += 1
    return pos + 1


def scripts(html: str) -> list[str]:
    html_lower = "".join(c.lower() if c.isascii() else c for c in html)
    bodies, pos = [], 0
    while (pos := html_lower.find("<", pos)) >= 0:
        if html_lower.startswith("<!--", pos):
            pos = html_lower.find("-->", pos + 4)
            if pos < 0:
                break
        elif html_lower.startswith("<script", pos) and html_lower[
            pos + 7 : pos + 8
        ] in tuple(" \t\r\n\f/>"):
            start = pos = _find_tag_end(html, pos + 7)
            while (pos := html_lower.find("</script", pos)) >= 0:
                if html_lower[pos + 8 :].lstrip(" \t\r\n\f").startswith(">"):
                    break
                pos += 1
            if pos < 0:
                break
            bodies.append(html[start:pos])
        pos += 1
    return [body for body in bodies if body]


def payload(html: str, kind: str) -> str | None:
    script = next((body for body in scripts(html) if PAYLOAD_MARKERS[kind] in body), "")
    variable = f"et.rsStat.{PAYLOAD_MARKERS[kind]}"
    while variable in script:
        script = script.split(variable, 1)[1]
        rest = script.lstrip()
        literal, terminator, _ = rest[1:].lstrip().partition("];")
        if rest[:1] == "=" and literal[:1] == "[" and terminator:
            if kind == "series" or "\n" not in literal:
                return literal + "]"
    return None


def decode(literal: str | None, date_calls: bool) -> list[list] | None:
    """Parse a JavaScript array literal into rows, or return None if it is missing or malformed.

    If `date_calls` is set, `new Date(y,m,d)` calls become ISO date strings. Calls with an
    out-of-range date keep their source text.
    """

    def reject_constant(name):
        raise ValueError(name)

    if literal is None:
        return None
    tokens, pos, quote = [], 0, None
    while pos < len(literal):
        token, step = literal[pos], 1
        if quote and token == "\\":
            token = literal[pos : pos + 2].replace("\\'", "'")
            step = 2
        elif token == quote or (not quote and token in "\"'"):
            token, quote = '"', None if quote else token
        elif token == '"':
            token = '\\"'
        elif date_calls and not quote and literal.startswith("new Date(", pos):
            call = literal[pos : literal.find(")", pos) + 1]
            parts = call[9:-1].split(",")
            if len(parts) == 3 and all(
                part.isascii() and part.isdigit() for part in parts
            ):
                year, month, day = map(int, parts)
                iso_date = f"{year:04}-{month + 1:02}-{day:02}"
                token = json.dumps(iso_date if parse_date(iso_date) else call)
                step = len(call)
        tokens.append(token)
        pos += step
    try:
        rows = json.loads("".join(tokens), parse_constant=reject_constant)
    except ValueError:
        return None
    return (
        rows
        if isinstance(rows, list) and all(isinstance(row, list) for row in rows)
        else None
    )


def parse_date(cell) -> date | None:
    try:
        return day if (day := date.fromisoformat(cell)).isoformat() == cell else None
    except (TypeError, ValueError):
        return None


def as_text(cell) -> str | None:
    return (
        cell
        if cell is None or isinstance(cell, str)
        else json.dumps(cell, separators=",:")
    )


def as_number(cell) -> float | None:
    try:
        return float(cell) if set(as_text(cell)) <= set("0123456789+-.eE") else None
    except (TypeError, ValueError):
        return None


def parse_int(cell) -> int | None:
    number = as_number(cell)
    return int(number) if number is not None and number.is_integer() else None


def get_cell(row: list, pos: int):
    return row[pos] if 0 <= pos < len(row) else None


def get_cell_by_name(header: list, row: list, name: str):
    return get_cell(row, header.index(name)) if name in header else None


def read_csv(body: str) -> tuple[str, list | None, list]:
    lines = [line for line in body.replace("\r\n", "\n").split("\n") if line]
    if not lines:
        return "empty", None, []
    header, *rows = (next(csv.reader([line])) for line in lines)
    return (
        "ragged" if any(len(row) > len(header) for row in rows) else "ok",
        header,
        rows,
    )


def write_csv(header: list, rows: list) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows([header, *rows])
    return buffer.getvalue()


def parse_train_no(file_name: str) -> str:
    return file_name.removesuffix(".html").split("_")[-1]


def find_components(nodes, edges) -> set[frozenset]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if a in components and b in components and components[a] is not components[b]:
            smaller, larger = sorted((components[a], components[b]), key=len)
            larger |= smaller
            components |= dict.fromkeys(smaller, larger)
    return {
        frozenset(component)
        for component in {id(c): c for c in components.values()}.values()
    }


class PageTable:
    """A parsed page payload with its header, valid rows and rejection reasons."""

    def __init__(self, html: str, kind: str):
        self.text = payload(html, kind)
        decoded_rows = decode(self.text, date_calls=kind == "series")
        self.void = decoded_rows is None
        header, *body = decoded_rows or [[]]
        self.header = [as_text(cell) for cell in header]
        if kind == "series":
            labels = (
                cell.get("label") if isinstance(cell, dict) else None
                for cell in header[1:]
            )
            self.header = ["Date", *map(as_text, labels)]
        self.body, self.kept, self.rejects = body, {}, []
        for row_pos, row in enumerate(body):
            if len(row) > len(header):
                self.rejects.append((row_pos, "ragged"))
            elif kind == "series" and parse_date(get_cell(row, 0)) is None:
                self.rejects.append((row_pos, "bad_date"))
            else:
                self.kept[row_pos] = row + [None] * (len(header) - len(row))
        if self.void:
            reason = (
                "empty_page"
                if not html
                else "no_payload" if self.text is None else "bad_json"
            )
            self.rejects = [(None, reason)]
        elif kind == "series" and not body:
            self.rejects = [(None, "no_dates")]


class ReferenceQueries:
    def __init__(self, folder: str):
        self.folder = folder
        self.pages = {
            row["file_name"]: row["html"] for row in self._table("history_pages")
        }
        self.files = {row["file_path"]: row["body"] for row in self._table("csv_files")}

    def _table(self, name: str) -> list[dict]:
        return pq.read_table(Path(self.folder, f"{name}.parquet")).to_pylist()

    def _sql(self, name: str) -> list[tuple]:
        return get_sql_rows(name, self.folder)

    def _page_tables(self, *kinds: str):
        for name, html in self.pages.items():
            for kind in kinds if name.endswith(".html") else ():
                yield name, kind, PageTable(html, kind)

    def scan_pages(self):
        for name, html in self.pages.items():
            if html and name.endswith(".html") and "/" not in name:
                yield name, parse_train_no(name), len(html), hashlib.sha256(
                    html.encode()
                ).hexdigest()

    def extract_scripts(self):
        for name, html in self.pages.items():
            yield from ((name, *script) for script in enumerate(scripts(html)))

    def first_script_with_marker(self):
        for page in self._table("pages"):
            matches = (
                s for s in enumerate(scripts(page["html"] or "")) if "track(" in s[1]
            )
            yield page["page_id"], *next(matches, (None, None))

    def extract_payloads(self):
        for name, kind, table in self._page_tables(*PAYLOAD_MARKERS):
            yield name, kind, parse_train_no(name), table.text

    def decode_payloads(self):
        for name, kind, table in self._page_tables(*PAYLOAD_MARKERS):
            reject_reasons = dict(table.rejects)
            for row_pos, row in enumerate(table.body):
                yield name, kind, row_pos, parse_train_no(name), [
                    *map(as_text, row)
                ], reject_reasons.get(row_pos)

    def header_labels(self):
        for name, _, table in self._page_tables("series"):
            for station_pos, label in enumerate(table.header[1:]):
                yield name, station_pos, parse_train_no(name), label

    def filter_usable_pages(self):
        for name, html in self.pages.items():
            if html and name.endswith(".html"):
                yield name, parse_train_no(name), *(
                    payload(html, kind) is not None for kind in PAYLOAD_MARKERS
                )

    def page_station_names(self):
        name_counts_by_code = defaultdict(Counter)
        for name, html in self.pages.items():
            script = next((body for body in scripts(html) if "stnname" in body), "")
            literal = script.partition("stnname=")[2].partition("};")[0]
            if name.endswith(".html") and (
                decoded := decode(f"[[{literal}}}]]", False)
            ):
                for code, station_name in decoded[0][0].items():
                    name_counts_by_code[code][station_name] += 1
        station_lookup = {row[2]: row[3] for row in self._sql("first_station_per_code")}
        for code, counts in name_counts_by_code.items():
            most_common_name = max(sorted(counts), key=counts.get)
            lookup_name = station_lookup.get(code)
            status = {None: "only_in_pages", most_common_name: "same"}.get(
                lookup_name, "differs"
            )
            yield code, most_common_name, counts.total(), len(
                counts
            ), lookup_name, status

    def summary_table(self):
        for name, _, table in self._page_tables("summary"):
            for row_pos, row in table.kept.items():
                station = as_text(get_cell_by_name(table.header, row, "Stations"))
                yield name, row_pos, parse_train_no(name), station, as_number(
                    get_cell(row, len(row) - 1)
                )

    def summary_counts(self):
        for name, _, table in self._page_tables("summary"):
            header = table.header
            station_col_pos = header.index("Stations") if "Stations" in header else -1
            metric_cols = [
                col_pos
                for col_pos in range(len(header) - 1)
                if col_pos != station_col_pos
            ]
            for row_pos, row in table.kept.items():
                stop = parse_train_no(name), as_text(get_cell(row, station_col_pos))
                for metric_pos, col_pos in enumerate(metric_cols):
                    yield name, row_pos, metric_pos, *stop, header[col_pos], parse_int(
                        row[col_pos]
                    )

    def series_table(self):
        for name, _, table in self._page_tables("series"):
            for row_pos, (day, *cells) in table.kept.items():
                delays = [as_number(cell) for cell in cells]
                yield name, row_pos, parse_train_no(name), parse_date(
                    day
                ), table.header[1:], delays

    def page_delays(self):
        for name, row_pos, train_no, day, stations, delays in self.series_table():
            for station_pos, stop in enumerate(zip(stations, delays, strict=True)):
                yield name, row_pos, station_pos, train_no, day, *stop

    def page_rejects(self):
        for name, kind, table in self._page_tables(*PAYLOAD_MARKERS):
            yield from (
                (name, kind, row_pos, parse_train_no(name), reason)
                for row_pos, reason in table.rejects
            )

    def _series_of_stops(self) -> dict[tuple, list[float]]:
        delay_columns = defaultdict(lambda: defaultdict(list))
        for name, _, station_pos, _, _, station, delay in self.page_delays():
            delay_columns[name, station][station_pos] += (
                [] if delay is None else [delay]
            )
        unmatched = {
            key: list(by_position.values())
            for key, by_position in delay_columns.items()
        }
        series_by_stop = {}
        for name, row_pos, _, station, _ in self.summary_table():
            candidates = unmatched.get((name, station)) if station is not None else None
            series_by_stop[name, row_pos] = candidates.pop(0) if candidates else []
        return series_by_stop

    def delay_frequency(self):
        series = self._series_of_stops()
        for row in self.summary_counts():
            n_days = len(series[row[:2]])
            yield *row, n_days, (
                row[-1] / n_days if n_days and row[-1] is not None else None
            )

    def summary_reconciliation(self):
        series = self._series_of_stops()
        for row in self.summary_table():
            mean = fmean(series[row[:2]]) if series[row[:2]] else None
            if mean is None or row[-1] is None:
                yield *row, mean, "unknown"
            else:
                yield *row, mean, "agrees" if abs(mean - row[-1]) <= 0.5 else "differs"

    def _storage_order(self) -> dict[str, tuple]:
        pages = self._table("history_pages")
        return {
            page["file_name"]: (page["stored_at"], page["file_name"]) for page in pages
        }

    def incremental_ingest(self):
        first_page_by_train = {}
        for name in sorted(self.pages, key=self._storage_order().get):
            if name.endswith(".html") and self.pages[name]:
                first_page_by_train.setdefault(parse_train_no(name), name)
        return [
            row for row in self.page_delays() if first_page_by_train[row[3]] == row[0]
        ]

    def upsert_page_delays(self):
        target = {row[:3]: row[3:] for row in self._sql("current_delays")}
        sort_keys = self._storage_order()
        delay_rows = sorted(
            self.page_delays(), key=lambda row: (sort_keys[row[0]], row[1])
        )
        source = {
            (train_no, day, pos): tuple(value)
            for _, _, pos, train_no, day, *value in delay_rows
        }
        for key, value in (target | source).items():
            if key in source and key in target:
                yield *key, *value, "unchanged" if target[key] == value else "updated"
            else:
                yield *key, *value, "inserted" if key in source else "kept"

    def _raw_trains(self) -> set[str]:
        split_paths = (path.split("/") for path in self.files)
        return {
            parts[1]
            for parts in split_paths
            if parts[0] == "raw_csv" and len(parts) > 2
        }

    def pending_trains(self):
        pages_by_train = defaultdict(list)
        processed_trains = self._raw_trains()
        for name, html in self.pages.items():
            if (
                name.endswith(".html")
                and html
                and parse_train_no(name) not in processed_trains
            ):
                pages_by_train[parse_train_no(name)].append(name)
        return [
            (train_no, min(names), len(names))
            for train_no, names in pages_by_train.items()
        ]

    def pages_to_raw_csv(self):
        """Convert pending pages to raw CSVs, add them to `self.files` and return per-file stats."""
        file_stats = []
        for train_no, name, _ in self.pending_trains():
            for kind, file_kind in (("summary", "primary"), ("series", "time_series")):
                table = PageTable(self.pages[name], kind)
                if table.void:
                    continue
                header = ["Train", *(cell or "" for cell in table.header)]
                rows = []
                for row in table.kept.values():
                    cells = (
                        [str(parse_date(row[0])), *row[1:]] if kind == "series" else row
                    )
                    rows.append([train_no, *(as_text(cell) or "" for cell in cells)])
                self.files[f"raw_csv/{train_no}/{file_kind}.csv"] = write_csv(
                    header, rows
                )
                n_non_empty = sum(cell != "" for row in rows for cell in row)
                file_stats.append((train_no, file_kind, header, len(rows), n_non_empty))
        return file_stats

    def parse_stage(self):
        """Return each file's parse result, adding new raw and parsed CSVs to `self.files`."""
        trains = {row[0] for row in self.pending_trains()} | self._raw_trains()
        self.pages_to_raw_csv()
        results = []
        for train_no in trains:
            for kind in ("primary", "time_series"):
                source_path, target_path = (
                    f"{layer}_csv/{train_no}/{kind}.csv" for layer in ("raw", "parsed")
                )
                status, header, rows = read_csv(self.files.get(source_path, ""))
                if status != "ok" or target_path in self.files:
                    status = "existing" if status == "ok" else "invalid"
                    results.append((train_no, kind, status, None, None))
                    continue
                if kind == "primary":
                    header[-1] = AVG_DELAY_HEADER
                self.files[target_path] = write_csv(header, rows)
                results.append((train_no, kind, "saved", len(rows), header[-1]))
        return results

    def parse_summary(self):
        counts = Counter(row[2] for row in self.parse_stage())
        return [(status, counts[status]) for status in ("saved", "existing", "invalid")]

    def scan_csv_tolerant(self):
        for path, body in self.files.items():
            kind, _, suffix = path.split("/")[-1].partition(".")
            if kind in ("primary", "time_series", "weather") and suffix == "csv":
                status, header, rows = read_csv(body)
                yield path, kind, status, header, len(rows)

    def scan_mixed_header_csv(self):
        for path, _, status, header, _ in self.scan_csv_tolerant():
            for row_pos, row in enumerate(
                read_csv(self.files[path])[2] if status == "ok" else []
            ):
                for col_pos, column in enumerate(header):
                    yield path, row_pos, col_pos, column, get_cell(row, col_pos)

    def _to_publish(self, kind: str) -> list[str]:
        prefix = "weather/" if kind == "weather" else "parsed_csv/"
        return sorted(
            p for p in self.files if p.startswith(prefix) and p.endswith(f"/{kind}.csv")
        )

    def _readable(self, kind: str):
        for path in self._to_publish(kind):
            status, header, rows = read_csv(self.files[path])
            if status == "ok":
                yield path, header, rows

    def publish_delays(self):
        for path, header, rows in self._readable("time_series"):
            station_cols = [
                col_pos
                for col_pos, name in enumerate(header)
                if name not in ("Train", "Date")
            ]
            for row_pos, row in enumerate(rows):
                run_key = get_cell_by_name(header, row, "Train") or None, parse_date(
                    get_cell_by_name(header, row, "Date")
                )
                for station_pos, col_pos in enumerate(
                    station_cols if run_key[1] else []
                ):
                    yield path, row_pos, station_pos, *run_key, header[
                        col_pos
                    ], as_number(get_cell(row, col_pos))

    def publish_summaries(self):
        files = list(self._readable("primary"))
        column_names = {name for _, header, _ in files for name in header}
        for path, header, rows in files:
            for row_pos, row in enumerate(rows):
                stop = [
                    get_cell_by_name(header, row, name) or None
                    for name in ("Train", "Stations")
                ]
                stop.append(as_number(get_cell_by_name(header, row, AVG_DELAY_HEADER)))
                for metric in column_names - {"Train", "Stations", AVG_DELAY_HEADER}:
                    yield path, row_pos, metric, *stop, parse_int(
                        get_cell_by_name(header, row, metric)
                    )

    def publish_weather(self):
        for _, header, rows in self._readable("weather"):
            for row in rows:
                if day := parse_date(get_cell_by_name(header, row, "date")):
                    *cells, weather_code = (
                        get_cell_by_name(header, row, name) for name in MEASURES
                    )
                    train_no = get_cell_by_name(header, row, "train_no") or None
                    yield train_no, day, *map(as_number, cells), parse_int(weather_code)

    def _published_values(self):
        for _, header, rows in self._readable("primary"):
            for row in rows:
                train_no = get_cell_by_name(header, row, "Train") or None
                yield "primary", train_no, as_number(
                    get_cell_by_name(header, row, AVG_DELAY_HEADER)
                )
        yield from (("time_series", row[3], row[6]) for row in self.publish_delays())
        yield from (("weather", row[0], row[5]) for row in self.publish_weather())

    def publish_stage(self):
        row_counts = Counter(name for name, _, _ in self._published_values())
        for name in ("primary", "time_series", "weather"):
            n_files = len(self._to_publish(name))
            yield name, n_files, n_files - len(list(self._readable(name))), row_counts[
                name
            ]

    def station_codes(self):
        for path, header, rows in self._readable("primary"):
            for row_pos, row in enumerate(rows):
                stop = (
                    get_cell_by_name(header, row, name) or None
                    for name in ("Train", "Stations")
                )
                yield path, row_pos, *stop

    def origin_coords(self):
        coords_by_code = {
            row[2]: row[-2:] for row in self._sql("first_station_per_code")
        }
        origins = {}
        for _, header, rows in self._readable("primary"):
            if rows and (train_no := get_cell_by_name(header, rows[0], "Train")):
                origins.setdefault(
                    train_no, get_cell_by_name(header, rows[0], "Stations") or None
                )
        return [
            (train, code, *coords_by_code.get(code, (None, None)))
            for train, code in origins.items()
        ]

    def date_span(self):
        date_ranges = {}
        for _, header, rows in self._readable("time_series"):
            valid_rows = [
                row for row in rows if parse_date(get_cell_by_name(header, row, "Date"))
            ]
            if valid_rows and (
                train_no := get_cell_by_name(header, valid_rows[0], "Train")
            ):
                days = [
                    parse_date(get_cell_by_name(header, row, "Date"))
                    for row in valid_rows
                ]
                date_ranges[train_no] = (
                    train_no,
                    days[0],
                    days[-1],
                    min(days),
                    max(days),
                )
        return list(date_ranges.values())

    def weather_requests(self):
        date_ranges = {row[0]: row[1:3] for row in self.date_span()}
        for train_no, _, *coords in self.origin_coords():
            status = (
                "no_coords"
                if None in coords
                else "ready" if train_no in date_ranges else "no_dates"
            )
            daily_variables = list(REQUESTED_VARIABLES) if status == "ready" else None
            yield train_no, status, *coords, *date_ranges.get(
                train_no, (None, None)
            ), daily_variables

    def weather_range_join(self):
        archive = defaultdict(list)
        for row in self._table("weather_archive"):
            measures = (row[variable] for variable in MEASURE_VARIABLES.values())
            archive[row["lat"], row["lon"]].append((row["obs_date"], *measures))
        for train_no, status, lat, lon, start, end, _ in self.weather_requests():
            if status == "ready":
                grid_point = (
                    math.floor(lat * 4 + 0.5) / 4,
                    math.floor(lon * 4 + 0.5) / 4,
                )
                yield from (
                    (train_no, *obs)
                    for obs in archive[grid_point]
                    if start <= obs[0] <= end
                )

    def _responses(self, table_name: str) -> list[dict]:
        return sorted(
            self._table(table_name),
            key=lambda row: (row["fetched_at"], row["response_id"]),
        )

    def weather_source_agreement(self):
        responses = self._responses("weather_responses")
        fetch_order = {
            response["response_id"]: pos for pos, response in enumerate(responses)
        }
        api_rows = sorted(
            self._sql("flatten_weather"), key=lambda row: (fetch_order[row[0]], row[1])
        )
        latest_api_values = {row[2:4]: row[4:-1] for row in api_rows}
        diffs_by_key = defaultdict(list)
        for row in self.weather_range_join():
            for measure, api_value, archive_value in zip(
                MEASURES, latest_api_values.get(row[:2], ()), row[2:]
            ):
                if api_value is not None and archive_value is not None:
                    diffs_by_key[row[0], measure].append(api_value - archive_value)
        for key, diffs in diffs_by_key.items():
            yield *key, len(diffs), fmean(diffs), max(map(abs, diffs))

    def weather_stage(self):
        ready_trains = {row[0] for row in self.weather_requests() if row[1] == "ready"}
        first_success_ids = {}
        for response in self._responses("weather_responses"):
            if response["train_no"] in ready_trains and response[
                "http_status"
            ] in range(200, 300):
                first_success_ids.setdefault(
                    response["train_no"], response["response_id"]
                )
        return [
            row[2:]
            for row in self._sql("flatten_weather")
            if first_success_ids.get(row[2]) == row[0]
        ]

    def _fetch_and_parse(self):
        bodies = {
            row["response_id"]: row["body"] for row in self._responses("page_responses")
        }
        for _, file_name, status, response_id, _ in sorted(self._sql("fetch_stage")):
            if status == "fetched":
                self.pages.setdefault(file_name, bodies[response_id] or "")
        self.parse_stage()

    def publish_audit(self):
        self._fetch_and_parse()
        catalog_trains = {row[0] for row in self._sql("distinct_trains")}
        stops = defaultdict(set)
        delay_rows = defaultdict(set)
        weather_days = defaultdict(set)
        for _, _, train_no, station in self.station_codes():
            stops[train_no].add(station)
        for _, _, station_pos, train_no, day, station, delay in self.publish_delays():
            delay_rows[train_no].add((day, station_pos, station, delay))
        for train_no, day, *_ in [*self.publish_weather(), *self.weather_stage()]:
            if day:
                weather_days[train_no].add(day)
        for train_no in {*catalog_trains, *stops, *delay_rows, *weather_days} - {None}:
            run_days = {row[0] for row in delay_rows[train_no]}
            violation_counts = (
                len(run_days - weather_days[train_no]),
                len(
                    (stops[train_no] ^ {row[2] for row in delay_rows[train_no]})
                    - {None}
                ),
                sum(
                    n > 1
                    for n in Counter(row[:2] for row in delay_rows[train_no]).values()
                ),
            )
            is_ready = (
                train_no in catalog_trains
                and bool(run_days)
                and not any(violation_counts)
            )
            yield train_no, train_no in catalog_trains, len(
                run_days
            ), *violation_counts, is_ready

    def full_run(self):
        self._fetch_and_parse()
        new_weather = [
            ("weather", row[0], row[5]) for row in self.weather_stage() if row[1]
        ]
        groups = defaultdict(list)
        for name, train_no, value in [*self._published_values(), *new_weather]:
            groups[name, train_no].append(value)
        for key, values in groups.items():
            non_null = [value for value in values if value is not None]
            yield *key, len(values), len(non_null), sum(non_null) if non_null else None
