"""Natural ordering of file names: 'tweets_2.json' sorts before 'tweets_10.json'."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_RUNS = r"[0-9]+|[^0-9]+"


def natural_key(name: Column) -> Column:
    """A sort key that orders names run by run.

    The name is cut into maximal runs of digits and of non-digits, starting with a
    (possibly empty) non-digit run. Digit runs compare as integers of any length,
    through (length without leading zeros, digits); other runs compare in lower case.
    Sort by this key, then by the name itself to break ties.
    """
    runs = F.regexp_extract_all(name, F.lit(_RUNS), 0)
    runs = F.when(name.rlike("^[0-9]"), F.concat(F.array(F.lit("")), runs)).otherwise(runs)

    def element(run: Column) -> Column:
        digits = run.rlike("^[0-9]+$")
        stripped = F.regexp_replace(run, "^0+", "")
        return F.struct(
            F.when(digits, F.lit("")).otherwise(F.lower(run)).alias("text"),
            F.when(digits, F.length(stripped)).otherwise(F.lit(0)).alias("width"),
            F.when(digits, stripped).otherwise(F.lit("")).alias("digits"),
        )

    return F.transform(runs, element)
