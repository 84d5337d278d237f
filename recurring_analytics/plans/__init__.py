"""Runnable jobs: read the tables of a folder and produce one dataset.

Each job takes the session and the folder holding the warehouse tables and
returns a lazy DataFrame; jobs that store output take a destination folder
too, defaulting to a new folder under the session's checkpoint location.
"""
