"""Writers: tables and CSV exports. Writers are the only actions of the job."""
