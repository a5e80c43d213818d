FROM ${with_imported}
