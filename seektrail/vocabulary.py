"""Constants shared by producers, this library and consumers."""

# The five activity sources. These are the archive table names and the default log topic names.
VISITS = "visits"
BOOKMARKS = "bookmarks"
KEYSTROKES = "keystrokes"
QUERIES = "search_queries"
APP_EVENTS = "app_events"
SOURCES = (VISITS, BOOKMARKS, KEYSTROKES, QUERIES, APP_EVENTS)

# URLs of the study's site. Markers are matched as case-sensitive substrings.
PAGE_MARKER = "page"
SEARCH_MARKER = "search"
RESULTS_MARKER = "search-result"
SEARCH_PAGE = "/session/search"

# Visit states, bookmark actions and event types as clients send them.
PAGE_ENTER = "PageEnter"
PAGE_EXIT = "PageExit"
BOOKMARK = "Bookmark"
UNBOOKMARK = "Unbookmark"
CHALLENGE_START_EVENTS = ("ChallengeStarted", "FirstChallengeStarted")

# The nine metric types. These are also the default metric topic names.
TOTAL_COVER = "totalcover"
RELEVANT_BOOKMARKS = "bmrelevant"
PRECISION = "precision"
WRITING_TIME = "writingtime"
PAGE_STAY = "pagestay"
TOTAL_PAGE_STAY = "totalpagestay"
IF_QUOTES = "ifquotes"
FIRST_QUERY_TIME = "firstquerytime"
CHALLENGE_STARTED = "challengestarted"

TOTALS = (TOTAL_COVER, RELEVANT_BOOKMARKS, WRITING_TIME, TOTAL_PAGE_STAY)
RUNNING_METRICS = (*TOTALS, PRECISION)
METRICS = (*RUNNING_METRICS, PAGE_STAY, IF_QUOTES, FIRST_QUERY_TIME, CHALLENGE_STARTED)

# Totals that never decrease until they expire.
GROWING_TOTALS = (TOTAL_COVER, WRITING_TIME, TOTAL_PAGE_STAY)

# Metrics that are stored in milliseconds and published in seconds.
DURATIONS = (WRITING_TIME, PAGE_STAY, TOTAL_PAGE_STAY, FIRST_QUERY_TIME)

# Metric topics that the cleanup job monitors to tell whether a user's metric is still active.
WATCHED_TOPICS = (TOTAL_COVER, RELEVANT_BOOKMARKS, PRECISION, WRITING_TIME, PAGE_STAY)
