"""Clinical measures derived from patient records."""

from pyspark.sql import Column
from pyspark.sql.functions import datediff, try_divide, when

from cohortsmith.functions.numeric import finite_or_null, round_half_even

# Mean year length in days, and the conversion factor from lb/in^2 to kg/m^2.
DAYS_PER_YEAR = 365.25
IMPERIAL_BMI_FACTOR = 703.0


def age_at(event_date: Column, birth_date: Column) -> Column:
    """Return age in years at the event, to one decimal. Negative if the dates are reversed."""
    return round_half_even(datediff(event_date, birth_date) / DAYS_PER_YEAR)


def body_mass_index(weight_lbs: Column, height_inches: Column) -> Column:
    """Return BMI to one decimal, or null if the height is zero or the result is not finite."""
    bmi = try_divide(weight_lbs * IMPERIAL_BMI_FACTOR, height_inches * height_inches)
    return finite_or_null(round_half_even(bmi))


def has_follow_up_within(
    event_date: Column, follow_up_date: Column, days: int
) -> Column:
    """Return 1 if follow-up is 0 to ``days`` days after the event; 0 if not or a date is null."""
    in_window = datediff(follow_up_date, event_date).between(0, days)
    return when(in_window, 1).otherwise(0).cast("bigint")
