import json
import os
import zipfile

from anden.session import work_dir
from anden.sources.feed_csv import read_route_relations
from anden.sources.fleet import read_fleet_json
from anden.sources.osm_xml import read_osm_xml
from anden.sources.workbooks import read_workbooks, sheet_table
from anden.sources.feed_csv import FEED_TABLE_SCHEMAS


def _local_dir(spark, name):
    path = work_dir(spark, name)
    local = path[len("file:"):] if path.startswith("file:") else path
    os.makedirs(local)
    return local


CONTENT = (
    '<?xml version="1.0" encoding="UTF-8"?><office:document-content '
    'xmlns:office="urn:oasis:names:tc:opendocument:xmlns:office:1.0" '
    'xmlns:table="urn:oasis:names:tc:opendocument:xmlns:table:1.0" '
    'xmlns:text="urn:oasis:names:tc:opendocument:xmlns:text:1.0"><office:body><office:spreadsheet>'
    '<table:table table:name="stops">'
    '<table:table-row><table:table-cell office:value-type="string"><text:p>stop_id</text:p></table:table-cell>'
    '<table:table-cell office:value-type="string"><text:p>stop_code</text:p></table:table-cell>'
    '<table:table-cell office:value-type="string"><text:p>stop_name</text:p></table:table-cell></table:table-row>'
    '<table:table-row table:number-rows-repeated="2">'
    '<table:table-cell office:value-type="string"><text:p>0007</text:p></table:table-cell>'
    '<table:table-cell office:value-type="float" office:value="7"><text:p>7</text:p></table:table-cell>'
    '<table:table-cell office:value-type="string"><text:p>Peña<text:s text:c="2"/>Río</text:p></table:table-cell>'
    '</table:table-row>'
    '<table:table-row><table:table-cell table:number-columns-repeated="2" office:value-type="string">'
    '<text:p>x</text:p></table:table-cell><table:table-cell table:number-columns-repeated="50"/></table:table-row>'
    '<table:table-row table:number-rows-repeated="1048570"><table:table-cell table:number-columns-repeated="1024"/>'
    '</table:table-row></table:table></office:spreadsheet></office:body></office:document-content>'
)


def test_workbook_rows_expand_repeats(spark):
    # A made-up workbook with repeated rows and cells and a long empty tail.
    root = _local_dir(spark, "test_ods")
    with zipfile.ZipFile(os.path.join(root, "feedA.ods"), "w") as zf:
        zf.writestr("mimetype", "application/vnd.oasis.opendocument.spreadsheet")
        zf.writestr("content.xml", CONTENT)
    rows = read_workbooks(spark, f"{root}/*.ods")
    got = sorted((r.feed_id, r.sheet, r.row_no, tuple(r.cells)) for r in rows.collect())
    assert got == [("feedA", "stops", 1, ("stop_id", "stop_code", "stop_name")),
                   ("feedA", "stops", 2, ("0007", "7", "Peña  Río")), ("feedA", "stops", 3, ("0007", "7", "Peña  Río")),
                   ("feedA", "stops", 4, ("x", "x"))]
    table = sheet_table(rows, "stops", FEED_TABLE_SCHEMAS["stops"])
    first = table.where("stop_id = '0007'").first()
    assert (first.stop_code, first.stop_name, first.stop_lat) == (7, "Peña  Río", None)


def test_fleet_json_wrong_types_become_null(spark):
    root = _local_dir(spark, "test_json")
    os.makedirs(os.path.join(root, "costa"))
    # Made-up snapshot: one good element, one with wrong-typed values, one with keys missing.
    doc = {"resources": [
        {"vehicle_id": 9001, "sample_index": 0, "lat": 43.46, "lon": -3.8, "observed_at": "2024-01-08T08:40:00Z",
         "duty_id": " 007", "speed_kmh": 12.5, "uri": "ü"},
        {"vehicle_id": "abc", "sample_index": 1.5, "lat": "north", "lon": -3.8},
        {"vehicle_id": 7},
    ]}
    with open(os.path.join(root, "costa", "42.json"), "w", encoding="utf-8") as f:
        json.dump(doc, f, ensure_ascii=False)
    rows = read_fleet_json(spark, f"{root}/*/*.json").orderBy("vehicle_id").collect()
    assert [(r.feed_id, r.snapshot_id) for r in rows] == [("costa", 42)] * 3
    by_sample = {r.vehicle_id: r for r in rows}
    assert by_sample[9001].duty_id == " 007" and by_sample[9001].speed_kmh == 12.5 and by_sample[9001].uri == "ü"
    assert by_sample[7].lat is None
    odd = [r for r in rows if r.vehicle_id is None][0]
    assert odd.sample_index is None and odd.lat is None and odd.lon == -3.8


def test_osm_xml_keeps_order_and_text(spark):
    root = _local_dir(spark, "test_osm")
    with open(os.path.join(root, "city.osm"), "w", encoding="utf-8") as f:
        f.write('<?xml version="1.0" encoding="UTF-8"?><osm version="0.6">'
                '<node id="1" version="2" lat="43.5" lon="-3.8"/>'
                '<way id="10" version="3"><nd ref="2"/><nd ref="1"/><nd ref="2"/>'
                '<tag k="name" v="  Peña &amp; Río "/></way>'
                '<relation id="5" version="1"><member type="way" ref="10" role=""/>'
                '<member type="node" ref="1" role="stop"/></relation></osm>')
    rows = {r.element_type: r for r in read_osm_xml(spark, f"{root}/*.osm").collect()}
    assert rows["node"].tags == [] and rows["node"].extract_name == "city"
    assert rows["way"].node_refs == [2, 1, 2] and rows["way"].tags[0].value == "  Peña & Río "
    assert [(m.member_type, m.ref, m.role) for m in rows["relation"].members] == [("way", 10, ""), ("node", 1, "stop")]


def test_route_relations_csv(spark):
    root = _local_dir(spark, "test_relations")
    os.makedirs(os.path.join(root, "ria"))
    with open(os.path.join(root, "ria", "relations.csv"), "w", encoding="utf-8") as f:
        f.write('SH1,"Línea 1, ida",9000\nSH2,Vuelta,abc\n')
    rows = sorted(read_route_relations(spark, f"{root}/*/*.csv").collect(), key=lambda r: r.shape_id)
    assert [(r.feed_id, r.shape_id, r.route_name, r.relation_id) for r in rows] == [
        ("ria", "SH1", "Línea 1, ida", 9000), ("ria", "SH2", "Vuelta", None)]
