"""Writers and readers round-trip text exactly; outputs are replaced on a rerun."""

from __future__ import annotations

from blotter.operators import checks as C
from blotter.operators import quality as Q
from blotter.schema import COLUMNS
from blotter.plans.explore import compare_series_files
from blotter.sources import sinks
from blotter.sources.tables import complaint_records
from records import record, table


def test_clean_csv_round_trip_keeps_commas_quotes_and_spaces(spark, tmp_path):
    rows = [record(cmplnt_num="1", pd_desc='DETAIL, "QUOTED"', parks_nm="  padded park  "),
            record(cmplnt_num="2", parks_nm="Parque Ñandú, Norte", hadevelopt=""),
            record(cmplnt_num="3", prem_typ_desc=" ")]
    recs = complaint_records(table(spark, rows))
    path = str(tmp_path / "clean")
    sinks.sink_clean_csv(recs, path)
    back = sinks.scan_complaints_csv(spark, path)
    assert sorted(back.collect()) == sorted(recs.collect())
    sinks.sink_clean_csv(recs.limit(1), path)
    assert sinks.scan_complaints_csv(spark, path).count() == 1


def test_repeated_header_rows_in_csv_are_dropped(spark, tmp_path):
    path = tmp_path / "raw.csv"
    header = "CMPLNT_NUM,CMPLNT_FR_DT,CMPLNT_FR_TM,CMPLNT_TO_DT,CMPLNT_TO_TM,RPT_DT,KY_CD,OFNS_DESC,PD_CD,PD_DESC,CRM_ATPT_CPTD_CD,LAW_CAT_CD,JURIS_DESC,BORO_NM,ADDR_PCT_CD,LOC_OF_OCCUR_DESC,PREM_TYP_DESC,PARKS_NM,HADEVELOPT,X_COORD_CD,Y_COORD_CD,Latitude,Longitude,Lat_Lon"
    # A made-up delivery: a header, one record, the header again and one short record.
    body = '7,01/02/2010,10:00:00,,,01/03/2010,101,"A, B",217,X,COMPLETED,FELONY,AG,BRONX,40,INSIDE,P,,,1000000,200000,40.5,-73.9,"(40.5, -73.9)"'
    path.write_text("\n".join([header, body, header, "8,01/02/2010"]) + "\n")
    recs = sinks.scan_complaints_csv(spark, str(path))
    rows = {r.cmplnt_num: r for r in recs.collect()}
    assert set(rows) == {"7", "8"}
    assert rows["7"].ofns_desc == "A, B" and rows["8"].lat_lon == ""


def test_audit_round_trip(spark, tmp_path):
    recs = complaint_records(table(spark, [record(boro_nm="X"), record(cmplnt_num="2")]))
    judged = C.judge(recs, C.Lookups(precincts=spark.createDataFrame([(104,)], "precinct bigint"),
                                     housing=spark.createDataFrame([("A",)], "name string"),
                                     offense_dictionary=spark.createDataFrame([("104", "OFFENSE A")], "code string, description string"),
                                     detail_dictionary=spark.createDataFrame([("217", "DETAIL, 17")], "code string, description string")),
                     COLUMNS)
    audit = Q.column_audit(judged)
    path = str(tmp_path / "audit")
    sinks.sink_audit_tsv(audit, path)
    back = sinks.scan_audit_tsv(spark, path)
    cols = ["cmplnt_num", "column_name", "value", "reason", "outcome"]
    assert sorted(back.select(*cols).collect()) == sorted(audit.select(*cols).collect())
    assert back.where("column_name = 'boro_nm' AND outcome = 'invalid'").count() == 1


def test_lookup_list_keeps_commas_and_padding(spark, tmp_path):
    path = tmp_path / "names.txt"
    # Made-up development names.
    path.write_text("Elm Houses\nelm houses\nOak Court, Phase 2\n  Pine Towers  \n")
    names = sorted(r.name for r in sinks.scan_lookup_list(spark, str(path)).collect())
    assert names == ["  PINE TOWERS  ", "ELM HOUSES", "OAK COURT, PHASE 2"]


def test_large_export_is_read_in_parallel(spark, tmp_path):
    """One made-up export file without line breaks in values, read both ways."""
    rows = [record(cmplnt_num=str(i), pd_desc='DETAIL, "17"') for i in range(3000)]
    sinks.sink_clean_csv(table(spark, rows).coalesce(1), str(tmp_path / "export"))
    whole = sinks.scan_complaints_csv(spark, str(tmp_path / "export"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        split = sinks.scan_complaints_csv(spark, str(tmp_path / "export"), line_breaks=False)
        assert split.rdd.getNumPartitions() > 3 and whole.rdd.getNumPartitions() > 1
        assert sorted(split.collect()) == sorted(whole.collect()) and split.count() == 3000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_evenly_filled_files_are_read_without_a_shuffle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "RECORDS_PER_FILE", 50)
    recs = table(spark, [record(cmplnt_num=str(i), parks_nm="two\nlines") for i in range(5000)]).coalesce(1)
    for compression in ("none", "gzip"):
        sinks.sink_clean_csv(recs, str(tmp_path / compression), compression)
        back = sinks.scan_complaints_csv(spark, str(tmp_path / compression))
        assert "Exchange" not in back._jdf.queryExecution().toString()
        assert sorted(back.collect()) == sorted(recs.collect())


def test_series_files_pair_by_period_and_name(spark, tmp_path):
    """Made-up series: shuffled lines, periods that only one side has, names in either case."""
    files = {"months/crimes.csv": "12,5\n1,7\n3,9\n", "temps/t.csv": "3, 40.5\n\n1,30\n2,31\n",
             "years/crimes_by_STATENISLAND_per_year.csv": "2007,20\n2006,10\n", "years/crimes_by_bronx_per_year.csv": "2006,4\n",
             "years/notes.csv": "2006,99\n", "rates/statenisland_poverty.csv": "2006,10.1\n2008,9\n2007,11\n",
             "rates/Bronx_poverty.csv": "2006,28.5\n"}
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    pairs = compare_series_files(spark, *[str(tmp_path / d) for d in ("months", "temps", "years", "rates")])
    assert sorted(map(tuple, pairs.collect())) == [
        ("poverty", "bronx", 2006, 28.5, 4), ("poverty", "statenisland", 2006, 10.1, 10),
        ("poverty", "statenisland", 2007, 11.0, 20), ("temperature", "city", 1, 30.0, 7), ("temperature", "city", 3, 40.5, 9)]
