"""Readers for the energy-market inputs: tables, price bodies, ledgers, mail and workbooks."""
