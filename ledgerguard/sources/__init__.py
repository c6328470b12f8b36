"""Reading and writing the ledger, the event feed and stored artifacts."""
