"""DataFrame transformations shared by batch and streaming jobs.

Most take an *activity* DataFrame: visits, bookmarks, keystrokes, queries and application events
in a unified schema, distinguished by ``source``. Two columns define the order of a user's events:

``at_ms``
    The effective timestamp: client time for the archive, arrival time for the log.
``origin``
    A struct that identifies the row and breaks ties between equal ``at_ms`` values.

Durations are always computed from ``ts_ms``, the client timestamp.
"""
