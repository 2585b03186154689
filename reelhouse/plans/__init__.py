"""Jobs: each takes a session and the folder holding the input tables and returns a DataFrame.

Jobs that must leave tables behind write them under the session's shared
folder (see ``reelhouse.sources.workspace``) and return the written table.
"""
