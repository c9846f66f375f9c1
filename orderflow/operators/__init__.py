"""DataFrame -> DataFrame operators over market data.

Every operator carries K = (instrument_id, session, date) through, so one
plan covers many instruments, both sessions and any number of days.
"""
