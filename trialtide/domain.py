"""Column names and business constants shared across the library."""

USER = "user_uid"
LABEL = "success"
OFFER = "trial_length_offer"
TRIAL_LENGTH = "trial_length_days"
CHANNEL = "sub_utm_channel"

# The subscription plan and the two trial offers under analysis, by offer name and by length in days.
ANNUAL_PLAN_MONTHS = 12
WEEK_OFFER = "One Week"
MONTH_OFFER = "One Month"
OFFERS = (WEEK_OFFER, MONTH_OFFER)
TRIAL_LENGTHS = (7, 31)

# Calendar days of the longest trial; the signup date is day 1.
TRIAL_DAYS = range(1, 32)
DAY_COLUMNS = tuple(f"day_{day}" for day in TRIAL_DAYS)

DEFAULT_SEED = 42
