"""Ready-made jobs, each a function of a session and the folder of a lake or export.

That folder is only read. A report reads it directly. A job that changes tables does so on copies,
in a new lake below the session's shared work folder, and so serves as a rehearsal of the change.
Where SQL can state a job's result, ``sql/<job>.sql`` does.
"""
