"""Live views of traffic and of detectors.

Every monitor has two functions. ``track`` runs a stream that keeps its tables and checkpoint in one
folder. ``view`` reads the current result from that folder, also from another application.
"""
