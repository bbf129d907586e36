"""Jobs that build and maintain warehouse tables.

If no ``database`` is given, a job creates a scratch database in the shared folder.
"""
