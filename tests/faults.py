"""Fault injection for simulating a job crash at a chosen point."""


class Stop(Exception):
    pass
