"""Date reading (mixed provider formats) and calendar / hydrological date parts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.numbers import col_of, strip, with_settled

# Two-digit years at or above this value are 19xx, below it 20xx.
TWO_DIGIT_YEAR_PIVOT = 24


def safe_make_date(y: Column, m: Column, d: Column) -> Column:
    """make_date that yields NULL for impossible days (31 February, month 13, year 0)."""
    first = F.make_date(y, m, F.lit(1))
    ok = (y.between(1, 9999) & m.between(1, 12) & (d >= 1))
    return F.when(ok, F.when(d <= F.dayofmonth(F.last_day(first)), F.make_date(y, m, d)))


def with_sample_date(df: DataFrame, text: str, order: str, out: str) -> DataFrame:
    """Add column ``out``: sample date text read in the file's declared order ('ymd', 'mdy', 'dmy').

    The text is trimmed and cut at the first blank or 'T' (dropping any clock), then split on
    '/', '-' or '_' into exactly three integer parts.  One- or two-digit years pivot at 24.

    Built in stages, so that each part of the text is read once; filters on the day don't repeat them.
    """
    tmp = ["_sd_parts", "_sd_a", "_sd_b", "_sd_c", "_sd_alen", "_sd_clen", "_sd_y", "_sd_ylen", "_sd_m", "_sd_d", "_sd_year"]
    # one pattern finds the day; what it gives holds digits and separators only
    day = F.regexp_extract(F.col(text), r"^\s*([0-9]+[-/_][0-9]+[-/_][0-9]+)(?=[\sT]|$)", 1)
    df = df.withColumn("_sd_parts", F.split(F.translate(day, "/_", "--"), "-"))
    df = df.withColumns({"_sd_a": F.get("_sd_parts", 0), "_sd_b": F.get("_sd_parts", 1), "_sd_c": F.get("_sd_parts", 2)})
    df = df.withColumns({"_sd_alen": F.length("_sd_a"), "_sd_clen": F.length("_sd_c"),
                         **{part: F.col(part).try_cast("int") for part in ("_sd_a", "_sd_b", "_sd_c")}})
    o = F.col(order)
    df = df.withColumns({
        "_sd_y": F.when(o == "ymd", F.col("_sd_a")).when(o.isin("mdy", "dmy"), F.col("_sd_c")),
        "_sd_ylen": F.when(o == "ymd", F.col("_sd_alen")).otherwise(F.col("_sd_clen")),
        "_sd_m": F.when(o.isin("ymd", "dmy"), F.col("_sd_b")).when(o == "mdy", F.col("_sd_a")),
        "_sd_d": F.when(o == "ymd", F.col("_sd_c")).when(o == "mdy", F.col("_sd_b")).when(o == "dmy", F.col("_sd_a"))})
    century = F.when(F.col("_sd_ylen") <= 2, F.when(F.col("_sd_y") >= TWO_DIGIT_YEAR_PIVOT, 1900).otherwise(2000)).otherwise(0)
    df = df.withColumn("_sd_year", F.col("_sd_y") + century)
    return with_settled(df, out, day_from_parts(F.col("_sd_year"), F.col("_sd_m"), F.col("_sd_d"))).drop(*tmp)


def day_from_parts(y: Column, m: Column, d: Column) -> Column:
    """The calendar day of integer parts; NULL when it does not exist (31 February, month 13, year 0)."""
    days = (F.when(m.isin(1, 3, 5, 7, 8, 10, 12), 31).when(m.isin(4, 6, 9, 11), 30)
            .when(m == 2, F.when(((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0), 29).otherwise(28)))
    ok = y.between(1, 9999) & (d >= 1) & (d <= days)
    return F.when(ok, F.make_date(y, m, d))


ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
US_DAY = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def parse_flow_date(text) -> Column:
    """Gauge date text: 'YYYY-MM-DD' or 'M/D/YYYY'; anything else (or an impossible day) NULL."""
    t = col_of(text)
    # a cast reads days faster than a date pattern, but would take a line break after them
    return F.coalesce(F.when(t.rlike(ISO_DAY) & (F.length(t) == 10), t.try_cast("date")),
                      F.try_to_date(F.when(t.rlike(US_DAY), t), "M/d/yyyy"))


def water_year(d) -> Column:
    """Water year: the calendar year in which the October-to-September year ends."""
    d = col_of(d)
    return F.year(d) + F.when(F.month(d) >= 10, 1).otherwise(0)


def hydro_day(d) -> Column:
    """Day of the water year, 1 October being day 1."""
    d = col_of(d)
    start = F.make_date(water_year(d) - 1, F.lit(10), F.lit(1))
    return F.datediff(d, start) + 1


def days_in_year(d) -> Column:
    return F.dayofyear(F.make_date(F.year(col_of(d)), F.lit(12), F.lit(31)))


def dec_year(d) -> Column:
    """Decimal year at the middle of the day: year + (day_of_year - 0.5) / days in the year."""
    d = col_of(d)
    return F.year(d) + (F.dayofyear(d) - F.lit(0.5)) / days_in_year(d)


def season_label(lter, month) -> Column:
    """Hydrological season of a month; the polar group (MCM) and the tropical group (LUQ) differ."""
    lter, month = col_of(lter), col_of(month)
    default = (F.when(month.between(1, 3), "winter").when(month.between(4, 6), "freshet")
               .when(month.between(7, 9), "growing season").when(month.between(10, 12), "fall"))
    polar = (F.when(month == 12, "freshet").when(month == 1, "growing season").when(month == 2, "fall")
             .when(month.between(3, 11), "winter"))
    return F.when(lter == "MCM", polar).when(lter == "LUQ", F.lit("")).otherwise(default)


def period_rule(lter) -> tuple[Column, Column]:
    """(start month, length in months) of a stream's period of analysis."""
    lter = col_of(lter)
    start = F.when(lter == "MCM", F.lit(12)).otherwise(F.lit(10))
    length = F.when(lter == "MCM", F.lit(2)).otherwise(F.lit(12))
    return start, length


def period_year(d, start: Column, length: Column) -> tuple[Column, Column]:
    """(in_period, pa_year): whether the day lies in the period, and the year the period ends."""
    d = col_of(d)
    offset = F.pmod(F.month(d) - start, F.lit(12))
    in_period = offset < length
    end_month_offset = start - 1 + length  # months after January of the start year
    start_year = F.when(F.month(d) >= start, F.year(d)).otherwise(F.year(d) - 1)
    end_year = start_year + F.floor((end_month_offset - 1) / 12).cast("int")
    return in_period, F.when(in_period, end_year)
