from tallyhouse.command_line import main

raise SystemExit(main())
