"""Writers: derivatives, token files, entity lists and vector exports."""
