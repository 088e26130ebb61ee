"""Business constants shared by the jobs.

Values here are business rules of the weekly report; change them here rather
than inside the jobs.
"""

# Country calling code stripped when building phone match keys.
COUNTRY_CODE = "353"

# Directions that make a leg part of an inbound call.
INBOUND_DIRECTIONS = ("Inbound", "Inbound Queue")

# Joiners of the rolled-up set columns of a call.
DIRECTION_JOINER = ","
STATUS_JOINER = ","
ACTIVITY_JOINER = " | "

# Opening hours per weekday (Monday = 0): (opening hour, closing hour).
# The opening hour is inside opening time, the closing hour is not.
OPENING_HOURS = {
    0: (8, 20),
    1: (8, 20),
    2: (8, 20),
    3: (8, 20),
    4: (8, 20),
    5: (8, 18),
    6: (10, 16),
}

# Out-of-hours contacts above this count are flagged as significant.
OUT_OF_HOURS_SIGNIFICANT = 100

# Default minimum wait (seconds) for the waited-long-enough abandon filter.
MIN_WAIT_SECONDS = 20

# Default similarity threshold of the fuzzy trade tagging.
FUZZY_THRESHOLD = 0.8

# Caller-id fragments of administrative lines removed before reporting.
ADMIN_CALLER_MARKERS = ("Admin Main DID", "Admin Divert")

# Journey markers counted in call activity text (matched ignoring case).
JOURNEY_MARKERS = {"queue": "queue", "out_of_office": "out of office", "voice_agent": "voice agent"}

# Phrases that introduce a party in call activity text, and the system
# parties whose names are kept when activity text is redacted.
HANDOFF_PHRASES = ("Ended by ", "Answered by ", "was replaced by ", "call was taken by ")
SYSTEM_PARTIES = ("Voice Agent", "System", "Queue", "Shared Parking")

# Pseudonym prefixes.
PHONE_PSEUDONYM_PREFIX = "+3538"
NAME_PSEUDONYM_PREFIX = "CUSTOMER "

# Address that the phone system mails its feeds from, as stored.
FEED_SENDER = "export@dealer-feed.example"

# Attachment-name fragments of the two mailed feeds (one misspelling seen in
# real deliveries is accepted for the abandoned feed).
FEED_ATTACHMENT_MARKERS = {
    "legs": ("CallLogLastWeek",),
    "abandoned": ("AbandonedCallslastweek", "AbanodonedCallslastweek"),
}

# Fixed-width customer/vehicle feed: (field, first 1-based position, last
# position, type).
FIXED_WIDTH_LAYOUT = (
    ("customer_number", 1, 17, "int"),
    ("customer_full_name", 18, 153, "str"),
    ("telephone_number", 154, 184, "str"),
    ("email_address", 185, 285, "str"),
    ("enquiry_creation_date", 286, 316, "date"),
    ("enquiry_number", 317, 322, "int"),
    ("deposit_date", 323, 335, "date"),
    ("invoice_date", 336, 357, "date"),
    ("vehicle_number", 358, 363, "int"),
    ("model", 364, 379, "str"),
    ("variant", 380, 395, "str"),
    ("colour_code", 396, 411, "str"),
    ("registration_number", 412, 420, "str"),
)
FIXED_WIDTH_LINE_LENGTH = 420
